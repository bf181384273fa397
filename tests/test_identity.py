"""Identity linking against union-find over the raw tables; fuzzy matching on made-up rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starmart.plans import identity
from tests.conftest import data_dir
from tests.test_operators import union_find


def strip(v):
    return None if v is None else v.strip(" ")


def as_integer_text(v):
    if v is None:
        return None
    body = v[1:] if v[:1] in "+-" else v
    if not body or not body.isdigit():
        return None
    return str(int(v))


def brute_force_edges(folder):
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    edges, nodes = [], set()

    def link(a, b):
        for n in (a, b):
            if n is not None:
                nodes.add(n)
        if a is not None and b is not None:
            edges.append((a, b))

    def node(kind, v):
        return None if v is None else f"{kind}:{v}"

    for r in rows("crm_cust_info"):
        link(node("crm_id", as_integer_text(strip(r["cst_id"]))), node("crm_key", strip(r["cst_key"])))
    for r in rows("erp_cust_az12"):
        cid = strip(r["cid"])
        key = cid[3:] if cid is not None and cid.startswith("NAS") else cid
        link(node("erp_cid", cid), node("crm_key", key))
    for r in rows("erp_loc_a101"):
        cid = strip(r["cid"])
        link(node("loc_cid", cid), node("crm_key", None if cid is None else cid.replace("-", "")))
    for r in rows("crm_sales_details"):
        link(node("crm_id", str(r["sls_cust_id"])), None)
    return edges, nodes


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identity_components_match_union_find(spark, tables):
    folder = data_dir(tables)
    edges, nodes = brute_force_edges(folder)
    expected = union_find(edges, nodes)
    got = {f"{r.kind}:{r.value}": r.component
           for r in identity.customer_identity_components(spark, folder).collect()}
    assert got == expected


def test_fuzzy_matching_links_spelling_variants(spark, tmp_path):
    # Made-up customers: keys A and B are one person written two ways, C is someone else.
    crm = spark.createDataFrame(
        [("1", "A", "Anna", "Berg", "S", "F", "2020-01-01"),
         ("2", "B", " anna", "BÉRG ", "S", "F", "2021-01-01"),
         ("3", "C", "Anna", "Bergman", "S", "F", "2020-01-01"),
         ("4", "D", None, "Berg", "S", "F", "2020-01-01"),
         # E and F: swapped names and a wrong letter; G and H: one digit of the birth date;
         # I shares G's name, but neither birth date nor country.
         ("5", "E", "Olaf", "Lindqvist", "S", "M", "2020-01-01"), ("6", "F", "Lindkvist", "Olaf", "S", "M", "2020-01-01"),
         ("7", "G", "Jan", "Smit", "S", "M", "2020-01-01"), ("8", "H", "Jan", "Smit", "S", "M", "2020-01-01"),
         ("9", "I", "Jan", "Smit", "S", "M", "2020-01-01")],
        "cst_id string, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string")
    demo = spark.createDataFrame([("A", "1990-05-05", "F"), ("NASB", "1990-05-05", "F"),
                                  ("C", "1990-05-05", "F"), ("D", "1990-05-05", "F"),
                                  ("E", "1971-01-31", "M"), ("F", "1971-01-31", "M"), ("G", "1980-03-04", "M"),
                                  ("H", "1980-03-14", "M"), ("I", "1955-10-27", "M")],
                                 "cid string, bdate string, gen string")
    loc = spark.createDataFrame([("A", "DE"), ("B", "DE"), ("C", "DE"), ("D", "DE"), ("G", "DE"), ("H", "DE"),
                                 ("I", "US")],
                                "cid string, cntry string")
    for name, df in (("crm_cust_info", crm), ("erp_cust_az12", demo), ("erp_loc_a101", loc)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = identity.fuzzy_customer_matching(spark, str(tmp_path)).collect()
    assert {(r.cluster, r.customer_key) for r in got} == {
        ("A", "A"), ("A", "B"), ("E", "E"), ("E", "F"), ("G", "G"), ("G", "H")}
    assert {r.cluster_size for r in got} == {2}
    assert {r.customer_key: r.name_score for r in got}["B"] == 1.0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_master_records_account_for_every_source_row(spark, tables):
    folder = data_dir(tables)
    rows = identity.customer_master(spark, folder).collect()
    assert len({r.customer_group for r in rows}) == len(rows)
    for column, table in (("crm_rows", "crm_cust_info"), ("demographics_rows", "erp_cust_az12"),
                          ("location_rows", "erp_loc_a101")):
        assert sum(r[column] for r in rows) == pq.read_table(f"{folder}/{table}.parquet").num_rows
    groups = {r.component for r in identity.customer_identity_components(spark, folder).collect()
              if r.kind != "crm_id"}
    assert {r.customer_group for r in rows} == groups
