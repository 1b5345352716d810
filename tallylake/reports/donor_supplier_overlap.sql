WITH given AS (
    SELECT ano, sq_candidato, nr_cpf_cnpj_doador AS tax_number,
           count(*) AS donations,
           try_cast(sum(vr_receita) AS DECIMAL(25, 2)) AS donated,
           list(dt_receita) AS days
    FROM receipts
    WHERE vr_receita > 0
    GROUP BY ALL
),
paid AS (
    SELECT given.*, vr_despesa_contratada,
           len([given_on FOR given_on IN days IF spent_on - given_on BETWEEN 0 AND 30]) > 0 AS soon
    FROM given JOIN dated_expenses USING (ano, sq_candidato)
    WHERE nr_cpf_cnpj_fornecedor = tax_number AND vr_despesa_contratada > 0
)
SELECT ano, sq_candidato, tax_number, donations, donated,
       count(*) AS expenses,
       try_cast(sum(vr_despesa_contratada) AS DECIMAL(25, 2)) AS contracted,
       try_cast(sum(if(soon, vr_despesa_contratada, 0)) AS DECIMAL(25, 2)) AS contracted_soon_after
FROM paid
GROUP BY ALL
