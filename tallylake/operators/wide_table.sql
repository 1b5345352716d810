-- The wide table: the least register row of each candidate, with the totals of the three facts.
register AS (
    SELECT ano, sq_candidato, nm_candidato, nullif(sg_uf, '') AS sg_uf, sg_partido,
           nullif(ds_cargo, '') AS ds_cargo, ds_cor_raca, ds_genero
    FROM candidates AS c
    QUALIFY row_number() OVER (
        PARTITION BY ano, sq_candidato
        ORDER BY nm_candidato NULLS FIRST, c.sg_uf NULLS FIRST, sg_partido NULLS FIRST,
                 c.ds_cargo NULLS FIRST, ds_cor_raca NULLS FIRST, ds_genero NULLS FIRST
    ) = 1
),
counted_facts AS (
    SELECT ano, sq_candidato, ingestion_date, vr_bem_candidato FROM assets
    UNION ALL BY NAME
    SELECT ano, sq_candidato, ingestion_date, vr_despesa_contratada FROM expenses
    UNION ALL BY NAME
    SELECT ano, sq_candidato, ingestion_date, qt_votos_nominais, qt_votos_nominais_validos FROM votes WHERE nr_turno = 1
),
campaign_totals AS (
    SELECT register.*,
           try_cast(coalesce(sum(vr_bem_candidato), 0) AS DECIMAL(15, 2)) AS total_vr_bem_candidato,
           try_cast(coalesce(sum(vr_despesa_contratada), 0) AS DECIMAL(15, 2)) AS total_vr_despesa_contratada,
           try_cast(coalesce(sum(qt_votos_nominais), 0) AS BIGINT) AS total_qt_votos_nominais,
           try_cast(coalesce(sum(qt_votos_nominais_validos), 0) AS BIGINT) AS total_qt_votos_nominais_validos
    FROM register LEFT JOIN counted_facts USING (ano, sq_candidato)
    GROUP BY ALL
),
-- Dividing whole thousandths keeps the quotient exact up to the digit that decides the rounding.
campaigns AS (
    SELECT *,
           try_cast(
               ((total_vr_despesa_contratada * 1000)::HUGEINT // nullif(total_qt_votos_nominais, 0))::DECIMAL(30, 0) * 0.001
               AS DECIMAL(10, 2)
           ) AS custo_por_voto_reais
    FROM campaign_totals
)
