-- include: models/int_equipamentos_parada
