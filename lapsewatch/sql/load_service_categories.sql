-- load_service_categories
SELECT * FROM category_dim
