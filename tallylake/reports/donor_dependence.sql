WITH gifts AS (
    SELECT ano, sq_candidato, nr_cpf_cnpj_doador,
           sum(vr_receita) AS given,
           given::DOUBLE / sum(given) OVER (PARTITION BY ano, sq_candidato) AS share
    FROM receipts
    WHERE ds_origem_receita IN ('PESSOA FISICA', 'FINANCIAMENTO COLETIVO') AND vr_receita > 0
      AND sq_candidato IS NOT NULL AND nr_cpf_cnpj_doador IS NOT NULL
    GROUP BY ano, sq_candidato, nr_cpf_cnpj_doador
)
SELECT ano, sq_candidato,
       count(*) AS donors,
       try_cast(sum(given) AS DECIMAL(25, 2)) AS donated,
       first(nr_cpf_cnpj_doador ORDER BY given DESC, nr_cpf_cnpj_doador) AS top_donor,
       max(share) AS top_donor_share,
       1 / sum(share * share) AS effective_donors
FROM gifts
GROUP BY ano, sq_candidato
