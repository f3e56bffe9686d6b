import random
from unittest.mock import patch

from aislerank.models import lookalikes
from tests.support import create_df


def test_signatures_use_two_bytes_per_leaf_and_preserve_hash_order(spark):
    rng = random.Random(6)
    leaf_names = [f"leaf {n}" for n in range(400)]
    leaf_sets = [sorted(rng.sample(leaf_names, rng.randint(1, 30))) for _ in range(120)]
    records = [(n, n % 5 == 0, leaves) for n, leaves in enumerate(leaf_sets)]
    customers_df = create_df(
        spark, records, "customer_id long, is_model boolean, leaves array<string>"
    )
    with patch.object(
        lookalikes, "with_positions", wraps=lookalikes.with_positions
    ) as positions_spy:
        neighbours = lookalikes.find_nearest_sets(
            customers_df, count=2, min_gain=9, cell_size=32
        ).collect()
    assert neighbours
    for seed_id, candidate_id, _, similarity in neighbours:
        left = set(leaf_sets[seed_id])
        right = set(leaf_sets[candidate_id])
        assert similarity == len(left & right) / len(left | right)

    signatures_df = positions_spy.call_args_list[0].args[0]
    assert "leaves" not in signatures_df.columns
    sorted_rows = (
        signatures_df.filter("ordering = 1")
        .orderBy("signature", "customer_id")
        .collect()
    )
    hashed_df = customers_df.selectExpr(
        "*", "sort_array(transform(leaves, leaf -> hash(1, leaf))) AS h"
    )
    assert [(row.customer_id, len(row.signature)) for row in sorted_rows] == [
        (row.customer_id, 2 * len(row.leaves))
        for row in hashed_df.sort("h", "customer_id").collect()
    ]
