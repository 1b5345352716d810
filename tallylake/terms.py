"""Categorical values from the source data that report logic depends on."""

# ds_cargo: offices elected by party-list proportional representation.
PROPORTIONAL_OFFICES = ("DEPUTADO FEDERAL", "DEPUTADO ESTADUAL")

# ds_genero and ds_cor_raca.
GENDER_FEMALE = "FEMININO"
GENDER_MALE = "MASCULINO"
BLACK_RACE_CATEGORIES = ("PRETA", "PARDA")

# ds_sit_tot_turno: prefix shared by all outcomes in which the candidate was elected.
ELECTED_PREFIX = "ELEITO"

# ds_fonte_receita: public funding sources.
PUBLIC_SOURCES = ("FUNDO ESPECIAL", "FUNDO PARTIDARIO")

# ds_origem_receita: party funding, candidate self-funding, and donations from individuals.
PARTY_FUNDING = "PARTIDO"
SELF_FUNDING = "RECURSOS PROPRIOS"
PRIVATE_FUNDING = ("PESSOA FISICA", "FINANCIAMENTO COLETIVO")
