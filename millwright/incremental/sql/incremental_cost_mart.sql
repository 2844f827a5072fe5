-- include: models/fct_facilities_custos
