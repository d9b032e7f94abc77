-- invoice_quality_counts
SELECT * FROM invoice_counts
