"""The election datasets ("domains"), their published columns and their shared join keys."""

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

CANDIDATES = "candidatos"
ASSETS = "bens_candidato"
VOTES = "votacao_nominal"
EXPENSES = "prestacao_contas"
RECEIPTS = "receitas"
ALLIANCES = "coligacoes"
SEATS = "vagas"

# Both tuples are in the order in which a year's domains are checked.
CORE_DOMAINS = (CANDIDATES, ASSETS, VOTES, EXPENSES)
ALL_DOMAINS = (*CORE_DOMAINS, RECEIPTS, ALLIANCES, SEATS)

# The wide table in the gold layer.
CAMPAIGNS = "campaign_analytics"

# Candidate IDs are reassigned for each election, so the year is part of every key.
CANDIDATE_KEY = ("ano", "sq_candidato")
CONTEST_KEY = ("ano", "sg_uf", "ds_cargo")

# A column's name prefix indicates its data type.
MONEY_PREFIX = "vr_"
COUNT_PREFIX = "qt_"
DATE_PREFIX = "dt_"

COLUMNS = {
    CANDIDATES: (
        "sq_candidato",
        "nm_candidato",
        "sg_uf",
        "sg_partido",
        "ds_cargo",
        "ds_cor_raca",
        "ds_genero",
        "nr_turno",
        "nr_cpf_candidato",
        "dt_nascimento",
        "ds_grau_instrucao",
        "ds_ocupacao",
        "vr_despesa_max_campanha",
        "ds_sit_tot_turno",
    ),
    ASSETS: (
        "sq_candidato",
        "sg_uf",
        "nr_ordem_bem_candidato",
        "ds_tipo_bem_candidato",
        "ds_bem_candidato",
        "vr_bem_candidato",
    ),
    VOTES: (
        "sq_candidato",
        "nm_candidato",
        "sg_uf",
        "ds_cargo",
        "nr_turno",
        "cd_municipio",
        "nm_municipio",
        "nr_zona",
        "nr_secao",
        "qt_votos_nominais",
        "qt_votos_nominais_validos",
    ),
    EXPENSES: (
        "sq_candidato",
        "nm_candidato",
        "sg_uf",
        "sg_partido",
        "sq_despesa",
        "dt_despesa",
        "nr_cpf_cnpj_fornecedor",
        "nm_fornecedor",
        "ds_origem_despesa",
        "ds_despesa",
        "vr_despesa_contratada",
    ),
    RECEIPTS: (
        "sq_candidato",
        "nm_candidato",
        "sg_uf",
        "sg_partido",
        "sq_receita",
        "dt_receita",
        "ds_fonte_receita",
        "ds_origem_receita",
        "nr_cpf_cnpj_doador",
        "nm_doador",
        "sq_candidato_doador",
        "vr_receita",
    ),
    ALLIANCES: (
        "sq_coligacao",
        "nm_coligacao",
        "sg_uf",
        "sg_partido",
        "ds_composicao_coligacao",
    ),
    SEATS: ("sg_uf", "ds_cargo", "qt_vaga"),
}


def bronze_schema(domain: str) -> StructType:
    """Return a domain's bronze schema: its published columns as strings, then the election year and ingestion date."""
    source_schema = StructType(
        [StructField(name, StringType()) for name in COLUMNS[domain]]
    )
    return source_schema.add("ano", IntegerType()).add("ingestion_date", DateType())
