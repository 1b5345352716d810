WITH RECURSIVE evidence AS (
    SELECT {'ano': ano, 'sq_candidato': sq_candidato} AS candidacy, nr_cpf_candidato, lower(nm_candidato) AS name, born
    FROM dated_candidates
    WHERE sq_candidato IS NOT NULL
),
links (candidacy, other) AS (
    SELECT a.candidacy, b.candidacy FROM evidence AS a JOIN evidence AS b USING (nr_cpf_candidato)
    WHERE regexp_full_match(nr_cpf_candidato, '\d+')
    UNION
    SELECT a.candidacy, b.candidacy FROM evidence AS a JOIN evidence AS b USING (name, born) WHERE name <> ''
),
reached (candidacy, other) AS (
    SELECT candidacy, candidacy FROM evidence
    UNION
    SELECT reached.candidacy, links.other FROM reached JOIN links ON links.candidacy = reached.other
)
SELECT candidacy.ano, candidacy.sq_candidato,
       min(other).ano AS person_ano,
       min(other).sq_candidato AS person_sq_candidato,
       count(*) AS candidacies,
       count(DISTINCT other.ano) AS elections
FROM reached
GROUP BY 1, 2
