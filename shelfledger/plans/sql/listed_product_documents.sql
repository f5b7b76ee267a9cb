-- Good products that were requested for an id listed in their run.
SELECT * FROM good_products AS document
SEMI JOIN good_entries AS entry ON entry.run_date = document.run_date AND entry.product_id = document.requested_id
