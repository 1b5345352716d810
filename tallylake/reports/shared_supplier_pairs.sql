WITH customers AS (
    SELECT ano, sq_candidato, nr_cpf_cnpj_fornecedor, count(*) OVER (PARTITION BY ano, sq_candidato) AS suppliers
    FROM expenses
    WHERE sq_candidato IS NOT NULL AND nr_cpf_cnpj_fornecedor IS NOT NULL
    GROUP BY ano, sq_candidato, nr_cpf_cnpj_fornecedor
)
SELECT ano, a.sq_candidato AS candidate_a, b.sq_candidato AS candidate_b,
       a.suppliers AS suppliers_a, b.suppliers AS suppliers_b,
       count(*) AS shared,
       count(*) / (a.suppliers + b.suppliers - count(*)) AS jaccard
FROM customers AS a JOIN customers AS b USING (ano, nr_cpf_cnpj_fornecedor)
WHERE a.sq_candidato < b.sq_candidato
GROUP BY 1, 2, 3, 4, 5
HAVING shared >= 6 AND 10 * shared >= 3 * (a.suppliers + b.suppliers - shared)
