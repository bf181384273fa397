"""Customer identity: linking ids across sources, and probable duplicates.

Both jobs build a graph whose edges are linear in the input rows (a row is
linked to each key it carries) and label its connected components, so no
job ever pairs every row of a group with every other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import UNKNOWN
from starmart.functions.dates import parse_day_first
from starmart.functions.keys import strip_prefix, strip_separators
from starmart.functions.numbers import integer_value
from starmart.functions.text import trim_spaces
from starmart.operators.components import connected_components
from starmart.plans.silver import silver_frame
from starmart.session import checkpoint_root
from starmart.sources.tables import read_source


def _node(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(kind + ":"), value))


def identity_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges (src, dst) between identifiers of one customer; a missing identifier is NULL."""
    crm = read_source(spark, source_dir, "crm_cust_info")
    crm_id = integer_value(trim_spaces(F.col("cst_id")), "decimal(38,0)").cast("string")
    demo = read_source(spark, source_dir, "erp_cust_az12")
    loc = read_source(spark, source_dir, "erp_loc_a101")
    parts = [
        crm.select(_node("crm_id", crm_id).alias("src"),
                   _node("crm_key", trim_spaces(F.col("cst_key"))).alias("dst")),
        demo.select(_node("erp_cid", trim_spaces(F.col("cid"))).alias("src"),
                    _node("crm_key", strip_prefix(trim_spaces(F.col("cid")), "NAS")).alias("dst")),
        loc.select(_node("loc_cid", trim_spaces(F.col("cid"))).alias("src"),
                   _node("crm_key", strip_separators(trim_spaces(F.col("cid")))).alias("dst")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def identity_groups(edges: DataFrame, more_nodes: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component`` (the group's smallest node) of all identifiers."""
    complete = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loose = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    if more_nodes is not None:
        loose = loose.unionByName(more_nodes)
    return connected_components(complete, loose.where(F.col("node").isNotNull()))


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every identifier node with its identity group (the group's smallest node)."""
    sales = read_source(spark, source_dir, "crm_sales_details")
    own = sales.select(_node("crm_id", F.col("sls_cust_id").cast("string")).alias("node")).distinct()
    labels = identity_groups(identity_edges(spark, source_dir), own)
    return labels.select(F.substring_index("node", ":", 1).alias("kind"),
                         F.substr(F.col("node"), F.instr(F.col("node"), ":") + 1).alias("value"),
                         F.col("component"))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record for each real customer of the CRM and both ERP sources.

    The newest CRM profile of an identity group leads; ERP fills what it lacks.
    Rows are reduced by customer key before they meet their group, so repeated
    rows cost nothing in the join.
    """
    crm, demo, loc = (silver_frame(spark, source_dir, s) for s in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
    newest_first = F.coalesce(-F.unix_date("create_date"), F.lit(2**31 - 1)).alias("age")
    facts = {
        "lead": (crm, F.struct(newest_first, "first_name", "last_name", "marital_status", "gender")),
        "erp_gender": (demo, F.when(F.col("gender") != UNKNOWN, F.col("gender"))),
        "birth_date": (demo, parse_day_first(F.col("birth_date"))),
        "country": (loc, F.when(F.col("country") != UNKNOWN, F.col("country"))),
    }
    rows = None
    for table, key, count in ((crm, "customer_key", "crm_rows"), (demo, "customer_number", "demographics_rows"),
                              (loc, "customer_number", "location_rows")):
        own = {name: value for name, (source, value) in facts.items() if source is table}
        part = table.groupBy(_node("crm_key", F.col(key)).alias("node")).agg(
            F.count(F.lit(1)).alias(count), *[F.min(value).alias(name) for name, value in own.items()])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("crm_rows", "demographics_rows", "location_rows")]
    groups = (rows.join(identity_groups(identity_edges(spark, source_dir)), "node")
              .groupBy(F.col("component").alias("customer_group"))
              .agg(*[F.min(name).alias(name) for name in facts], *counts))
    return groups.select(
        "customer_group", "lead.first_name", "lead.last_name", "lead.marital_status",
        F.coalesce(F.nullif("lead.gender", F.lit(UNKNOWN)), "erp_gender", F.lit(UNKNOWN)).alias("gender"),
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"), "birth_date",
        "crm_rows", "demographics_rows", "location_rows")


# Accented lower-case letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿšžčćđłńśź"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyyszccdlnsz"


def _letters(c: Column) -> Column:
    """Lower-case letters only, accents folded (spaces, digits and punctuation removed)."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, PLAIN), r"[^\p{L}]", "")


def _slips(text: Column) -> Column:
    """``text`` itself and every text that results from leaving out one character."""
    gaps = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(gaps, text))


def match_keys(profiles: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Keys that only profiles of probably one person share.

    Two names that differ by one wrong, missing or added letter are equal once
    the right letter is left out of each, and the same holds for the digits of a
    date.  So a profile gets a key for each such slip of its name with its exact
    birth date, and for each slip of its birth date with its exact name and
    country.  Equal keys prove similarity; no pair needs comparing.  The two names
    may be swapped.  Birth dates after ``as_of`` are placeholders, not evidence.
    """
    first, last = _letters(F.col("first_name")), _letters(F.col("last_name"))
    born = F.when(F.col("birth_date") <= F.lit(as_of), F.date_format("birth_date", "yyyyMMdd"))
    rows = (profiles.select("customer_key", "country", F.array_join(F.array_sort(F.array(first, last)), " ").alias("name"),
                            born.alias("born"), ((first != "") & (last != "")).alias("named"))
            .where(F.col("named") & F.col("born").isNotNull()))
    names = rows.select("customer_key", F.explode(_slips(F.col("name"))).alias("slip"), "born").select(
        "customer_key", F.concat_ws("|", F.lit("name"), "slip", "born").alias("match_key"))
    dates = rows.where(F.col("country") != UNKNOWN).select(
        "customer_key", "name", "country", F.explode(_slips(F.col("born"))).alias("slip")).select(
        "customer_key", F.concat_ws("|", F.lit("date"), "name", "country", "slip").alias("match_key"))
    return names.unionByName(dates).distinct()


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole CRM row for each customer key, the newest, with ERP birth date and country."""
    crm = silver_frame(spark, source_dir, "crm_cust_info").where(F.col("customer_key").isNotNull())
    columns = F.struct("customer_id", "first_name", "last_name")
    newest = crm.groupBy("customer_key").agg(
        F.max_by(columns, F.struct("create_date", columns)).alias("r")).select("customer_key", "r.*")
    demo = silver_frame(spark, source_dir, "erp_cust_az12").groupBy(
        F.col("customer_number").alias("customer_key")).agg(F.min(parse_day_first(F.col("birth_date"))).alias("birth_date"))
    loc = silver_frame(spark, source_dir, "erp_loc_a101").groupBy(
        F.col("customer_number").alias("customer_key")).agg(F.min("country").alias("country"))
    return newest.join(demo, "customer_key", "left").join(loc, "customer_key", "left")


def fuzzy_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of customer keys that probably name one person, beyond exact key matches.

    Profiles are linked when their names differ by one slip and their birth dates
    agree, or the other way round within a country (see ``match_keys``).  Linked
    profiles form a cluster, named by its smallest customer key.  ``name_score`` is
    the likeness of a member's name to that of this key, from 0 to 1.
    """
    checkpoint_root(spark)
    profiles = customer_profiles(spark, source_dir).checkpoint(eager=True)
    keys = match_keys(profiles).checkpoint(eager=True)
    # Everyone with a key is linked to the smallest customer key that has it.
    leads = keys.groupBy("match_key").agg(F.min("customer_key").alias("src"), F.count(F.lit(1)).alias("n"))
    edges = (keys.join(leads.where("n > 1").drop("n"), "match_key").where(F.col("customer_key") != F.col("src"))
             .select("src", F.col("customer_key").alias("dst")).distinct())
    members = connected_components(edges).select(F.col("node").alias("customer_key"), F.col("component").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    name = F.array_join(F.array_sort(F.array(_letters(F.col("first_name")), _letters(F.col("last_name")))), " ")
    lead = profiles.select(F.col("customer_key").alias("cluster"), name.alias("lead_name"))
    likeness = 1 - F.levenshtein(name, F.col("lead_name")) / F.greatest(F.length(name), F.length("lead_name"))
    return (members.join(sizes, "cluster").join(lead, "cluster").join(profiles, "customer_key")
            .select("cluster", "cluster_size", "customer_key", "customer_id", "first_name", "last_name",
                    "birth_date", "country", likeness.alias("name_score")))
