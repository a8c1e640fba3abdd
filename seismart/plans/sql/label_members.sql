SELECT table_name, unnest(members) AS member FROM (VALUES
    ('dim_Status', ['ativo', 'apagado']),
    ('dim_Licenca', ['Creative Commons BY 2.0 Brasil', 'MIT License']),
    ('dim_Permissoes', ['leitor|sim', 'admin|nao', 'leitor|nao']),
    ('dim_DataColeta', ['2025-08-10', '2025-08-15', '2025-07-01']),
    ('dim_TempoColeta', ['2025-08-10 23:59:59.995000+00:00', '2025-08-15 12:30:33.995000+00:00',
        '2025-07-01 20:50:00.995000+00:00'])
) AS constants(table_name, members)
