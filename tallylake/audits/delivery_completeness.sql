WITH arrivals (dominio, ano, ingestion_date) AS (
    SELECT 'candidatos', ano, ingestion_date FROM candidatos
    UNION ALL SELECT 'bens_candidato', ano, ingestion_date FROM bens_candidato
    UNION ALL SELECT 'votacao_nominal', ano, ingestion_date FROM votacao_nominal
    UNION ALL SELECT 'prestacao_contas', ano, ingestion_date FROM prestacao_contas
    UNION ALL SELECT 'receitas', ano, ingestion_date FROM receitas
)
SELECT DISTINCT dominio, ano, ingestion_date,
       count(*) OVER (PARTITION BY dominio, ano, ingestion_date) AS row_count,
       (ingestion_date - min(ingestion_date) OVER election)::INTEGER AS days_after_first,
       count(*) OVER (election ORDER BY ingestion_date) AS rows_so_far,
       cume_dist() OVER (election ORDER BY ingestion_date) AS share_so_far
FROM arrivals
WINDOW election AS (PARTITION BY dominio, ano)
