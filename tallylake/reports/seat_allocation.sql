WITH lists AS (
    SELECT ano, sg_uf, ds_cargo, sq_candidato, sg_partido,
           (row_number() OVER (party ORDER BY total_qt_votos_nominais DESC, sq_candidato))::INTEGER AS list_position,
           total_qt_votos_nominais AS votes,
           sum(total_qt_votos_nominais) OVER party AS party_votes,
           total_vr_despesa_contratada AS spending
    FROM campaigns
    WHERE ds_cargo IN ('DEPUTADO FEDERAL', 'DEPUTADO ESTADUAL') AND sg_partido IS NOT NULL AND total_qt_votos_nominais > 0
    WINDOW party AS (PARTITION BY ano, sg_uf, ds_cargo, sg_partido)
)
SELECT ano, sg_uf, ds_cargo,
       (row_number() OVER (
           PARTITION BY ano, sg_uf, ds_cargo
           ORDER BY party_votes * 1000000000000000 // list_position DESC, party_votes DESC, sg_partido
       ))::INTEGER AS seat,
       sq_candidato, sg_partido, list_position, votes, try_cast(party_votes AS BIGINT) AS party_votes, spending
FROM lists JOIN (SELECT ano, sg_uf, ds_cargo, max(qt_vaga) AS on_offer FROM seats GROUP BY ALL) USING (ano, sg_uf, ds_cargo)
QUALIFY seat <= on_offer
