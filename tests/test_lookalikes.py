"""Customer similarity search shuffles bitmaps only into buckets that contain more than one customer."""

from basketry.mining import lookalikes
from basketry.operators.joins import join_in_tiles
from tests.support import collect_tuples


def test_singleton_buckets_are_excluded_from_join(spark, monkeypatch):
    joined_users = set()

    def join_spy(left, right, keys):
        if keys == ["bucket"]:
            joined_users.update(collect_tuples(left.select("user_id_a")))
        return join_in_tiles(left, right, keys)

    monkeypatch.setattr(lookalikes, "join_in_tiles", join_spy)
    disjoint_purchases = [
        (user, 100 * user + offset) for user in range(1, 200) for offset in range(10)
    ]
    overlapping_purchases = [(500, 100 + offset) for offset in range(8)]
    lines = spark.createDataFrame(
        disjoint_purchases + overlapping_purchases, "user_id bigint, product_id bigint"
    )
    assert collect_tuples(lookalikes.similar_customers(lines)) == [(1, 500, 8, 0.8)]
    assert joined_users == {(1,), (500,)}
