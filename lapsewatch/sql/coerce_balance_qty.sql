-- coerce_balance_qty
SELECT line_no, balance_raw, balance_qty FROM benefit_rows
