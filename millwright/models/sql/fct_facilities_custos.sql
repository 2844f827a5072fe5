WITH
-- include: models/marts
SELECT * FROM cost_mart
