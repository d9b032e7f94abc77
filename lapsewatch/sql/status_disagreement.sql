-- status_disagreement
SELECT guest_code, invoice_no, benefit_status, status AS invoice_status FROM decided
WHERE benefit_status IS NOT NULL AND status IS NOT NULL
  AND regexp_replace(benefit_status, '^__WS__+|__WS__+$', '', 'g') <> ''
  AND regexp_replace(status, '^__WS__+|__WS__+$', '', 'g') <> ''
  AND lower(regexp_replace(benefit_status, '^__WS__+|__WS__+$', '', 'g')) <> lower(regexp_replace(status, '^__WS__+|__WS__+$', '', 'g'))
