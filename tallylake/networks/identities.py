"""Entity resolution for candidates, handling per-election IDs, masked tax IDs and missing keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES, EXPENSES
from tallylake.functions.amounts import Money
from tallylake.functions.parsing import parse_day
from tallylake.operators.graphs import components_by_shared_tags
from tallylake.operators.joins import lookup_join
from tallylake.operators.similar_names import fuzzy_match_names
from tallylake.operators.wide import build_candidate_dimension
from tallylake.plans.inputs import read_clean
from tallylake.runtime.workspace import materialize


def resolve_persons(candidates: DataFrame) -> DataFrame:
    """Group candidacies that are transitively linked by the same tax ID, or the same name and birth date.

    Each person is identified by their minimum candidacy key.
    """
    tax_id = F.col("nr_cpf_candidato")
    name = F.lower("nm_candidato")
    # A tax ID is all digits and the other match key starts with a date, so the two types cannot collide.
    match_keys = F.array(
        F.when(tax_id.rlike(r"^[0-9]+\z"), tax_id),
        F.when(name != "", F.concat(parse_day("dt_nascimento").cast("string"), name)),
    )
    records = candidates.dropna(subset="sq_candidato").select(
        F.struct(*CANDIDATE_KEY).alias("id"), match_keys.alias("tags")
    )
    components = components_by_shared_tags(
        records.select("id", F.explode("tags").alias("tag")).dropna(subset="tag")
    )

    candidacies = records.select("id").distinct().join(components, "id", "left")
    candidacies = materialize(
        candidacies.withColumn("component", F.coalesce("component", "id"))
    )
    persons = candidacies.groupBy("component").agg(
        F.min("id").alias("least"),
        F.count("*").alias("candidacies"),
        F.count_distinct("id.ano").alias("elections"),
    )
    return lookup_join(candidacies, persons, ["component"]).select(
        "id.*",
        F.col("least.ano").alias("person_ano"),
        F.col("least.sq_candidato").alias("person_sq_candidato"),
        "candidacies",
        "elections",
    )


def suggest_keys(expenses: DataFrame, candidate_dim: DataFrame) -> DataFrame:
    """Match names on expenses with a null key to the closest candidate names in the same year and state.

    A key is suggested only if exactly one candidate is closest. Ties, including candidates with the same name,
    are left unresolved.
    """
    blocking_keys = ["ano", "sg_uf"]
    null_key_expenses = expenses.where(
        F.isnull("sq_candidato") & F.isnotnull("sg_uf") & (F.col("nm_candidato") != "")
    )
    query_names = null_key_expenses.groupBy(*blocking_keys, "nm_candidato").agg(
        F.count("*").alias("row_count"),
        Money.of("vr_despesa_contratada").sum().cents().alias("amount"),
        _normalize_candidate_name(),
    )
    known_names = candidate_dim.dropna(
        subset=["sq_candidato", "sg_uf", "nm_candidato"]
    ).groupBy(*blocking_keys, _normalize_candidate_name())
    known_names = known_names.agg(
        F.count("*").alias("bearers"), F.min("sq_candidato").alias("sq_candidato")
    )
    query_names = materialize(query_names)
    known_names = materialize(known_names)

    # An exact match is always the closest, so only fuzzy match the names that have none.
    fuzzy_matches = fuzzy_match_names(
        query_names.join(known_names, [*blocking_keys, "name"], "left_anti"),
        known_names,
        blocking_keys,
    )
    exact_pairs = query_names.selectExpr(
        *blocking_keys, "name", "name AS known_name", "0 AS distance"
    ).distinct()
    matches = fuzzy_matches.unionByName(exact_pairs).join(
        known_names.withColumnRenamed("name", "known_name"),
        [*blocking_keys, "known_name"],
    )
    matches_by_distance = matches.groupBy(*blocking_keys, "name", "distance").agg(
        F.sum("bearers").alias("nearest"), F.min("sq_candidato").alias("sq_candidato")
    )
    closest_match = F.min(F.struct("distance", "nearest", "sq_candidato"))
    best_matches = matches_by_distance.groupBy(*blocking_keys, "name").agg(
        closest_match.alias("best")
    )
    return query_names.join(best_matches, [*blocking_keys, "name"], "left").select(
        *query_names.drop("name").columns,
        "best.distance",
        F.zeroifnull("best.nearest").alias("nearest"),
        F.when(F.col("best.nearest") == 1, F.col("best.sq_candidato")).alias(
            "suggested_sq_candidato"
        ),
    )


def link_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each candidacy to a person across elections."""
    return resolve_persons(read_clean(spark, data_dir, CANDIDATES))


def recover_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely candidate for expense rows with a missing key."""
    candidate_dim = build_candidate_dimension(read_clean(spark, data_dir, CANDIDATES))
    return suggest_keys(read_clean(spark, data_dir, EXPENSES), candidate_dim)


def _normalize_candidate_name() -> Column:
    return F.regexp_replace(F.lower("nm_candidato"), " {2,}", " ").alias("name")
