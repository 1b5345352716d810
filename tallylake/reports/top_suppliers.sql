WITH paid AS (
    SELECT *, count(nm_fornecedor) OVER (PARTITION BY ano, ds_origem_despesa, nr_cpf_cnpj_fornecedor, nm_fornecedor) AS uses
    FROM expenses
    WHERE nr_cpf_cnpj_fornecedor IS NOT NULL AND vr_despesa_contratada > 0
)
SELECT ano, ds_origem_despesa,
       (row_number() OVER (market ORDER BY sum(vr_despesa_contratada) DESC, nr_cpf_cnpj_fornecedor))::INTEGER AS position,
       nr_cpf_cnpj_fornecedor,
       first(nm_fornecedor ORDER BY uses DESC, nm_fornecedor) AS nm_fornecedor,
       try_cast(sum(vr_despesa_contratada) AS DECIMAL(25, 2)) AS amount,
       count(DISTINCT sq_candidato) AS candidates,
       sum(vr_despesa_contratada)::DOUBLE / sum(sum(vr_despesa_contratada)) OVER market AS market_share
FROM paid
GROUP BY ano, ds_origem_despesa, nr_cpf_cnpj_fornecedor
WINDOW market AS (PARTITION BY ano, ds_origem_despesa)
QUALIFY position <= 10
