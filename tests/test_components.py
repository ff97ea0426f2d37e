"""Test connected components against a brute-force set-merging reference."""

import random

from pyspark.sql.types import LongType

from tallyvault.operators.components import find_connected_groups
from tallyvault.plans import history
from tallyvault.schemas import build_schema
from tests.support import assert_same_rows, make_df, fetch_sql_rows


def brute_force_components(memberships):
    component_by_member = {
        member: {member} for member, _ in memberships if member is not None
    }
    first_member_by_key = {}
    for member, link_key in memberships:
        if member is not None and link_key is not None:
            merged = (
                component_by_member[member]
                | component_by_member[first_member_by_key.setdefault(link_key, member)]
            )
            component_by_member.update(dict.fromkeys(merged, merged))
    return [
        (member, min(component), len(component))
        for member, component in component_by_member.items()
    ]


def test_linked_clients_matches_brute_force(spark, any_dir):
    expected = brute_force_components(
        fetch_sql_rows("SELECT client_id, agrmnt_id FROM dim_dep_agreement", any_dir)
    )
    assert_same_rows(history.linked_clients(spark, any_dir), expected)


def test_contraction_converges_on_long_chains_and_hubs(spark, as_if_large, scratch):
    rng = random.Random(0)
    chain = rng.sample(range(-(2**40), 2**40), 300)
    memberships = [
        (chain[link_key + offset], link_key)
        for link_key in range(len(chain) - 1)
        for offset in (0, 1)
    ]
    memberships += [(member, 1_000) for member in range(100)]
    memberships += [(member, 2_000 + n) for n in range(80) for member in (500, 501 + n)]
    memberships += [
        (rng.randrange(700, 900), rng.randrange(3_000, 3_150)) for _ in range(200)
    ]
    memberships += [(None, 1_000), (None, 0), (950, None), (951, None)]
    memberships_df = make_df(
        spark, memberships, build_schema(member=LongType(), via=LongType())
    )
    assert_same_rows(
        find_connected_groups(memberships_df, "member", "via", scratch),
        brute_force_components(memberships),
    )
