SELECT id_tipo, tipo_manutencao FROM tipo_manutencao
