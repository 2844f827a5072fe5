WITH
-- include: models/current_records
SELECT * FROM enriched
