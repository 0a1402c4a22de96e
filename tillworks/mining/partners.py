"""Exact top-N co-occurring items (partners), avoiding a full self-join of oversized baskets.

Regular baskets are counted directly, generating a bounded number of pairs per line. An oversized
basket, such as a stocktake booked as a sale, would be quadratic in the catalog size. Instead, items
that appear in exactly the same oversized baskets form an equivalence class, represented by one
leader. Among class members that co-occur with an item only in oversized baskets, only those with
the smallest ids can rank in its top N.

Oversized baskets can raise a pair count by at most the number of them that contain the item, so
pairs from regular baskets are looked up there only if they could reach the top N. Other partners
are searched in rounds by ascending id, and an item is pruned once no later partner could displace
its Nth. Neither bound affects the result; if nothing is pruned, the rounds cover every pair once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.hashing import fingerprint
from tillworks.functions.money import total
from tillworks.mining.baskets import basket_entries, count_baskets, item_frequencies
from tillworks.operators.joins import (
    join_in_blocks,
    lookup,
    shuffle_if_large,
    union_all,
)
from tillworks.operators.ordered import top_n_per_group
from tillworks.operators.skew import repartition_by_size
from tillworks.plans.receipts import bought
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

MIN_SHARED_BASKETS = 2
MAX_REGULAR_BASKET_SIZE = 512

# Partners searched in the first round over oversized baskets, and the growth factor per round.
FIRST_ROUND = 64
ROUND_GROWTH_FACTOR = 8

_PAIR_KEY = ["item_id", "partner_id"]
_PAIR_COUNT_COLUMNS = [*_PAIR_KEY, "n_baskets"]
_LEADER_PAIR_KEY = ["leader", "partner_leader"]


def find_top_partners(
    lines: DataFrame, n: int, max_regular_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Return each item's top `n` partners by shared baskets, with rank, confidence and lift."""
    all_entries = materialize(basket_entries(lines))
    frequencies = materialize(item_frequencies(all_entries))
    # Items in only one basket cannot have a partner, and they make up much of a stocktake.
    eligible_items = frequencies.filter(F.col("freq") >= MIN_SHARED_BASKETS)
    entries = all_entries
    is_oversized = F.col("basket_size") > max_regular_size
    if not entries.filter(is_oversized).isEmpty():
        pruned = basket_entries(
            entries.filter(is_oversized).join(eligible_items, "item_id", "left_semi")
        )
        entries = entries.filter(~is_oversized).unionByName(materialize(pruned))
    symmetric_pairs = F.stack(F.lit(2), *_PAIR_KEY, *reversed(_PAIR_KEY)).alias(
        *_PAIR_KEY
    )
    counts = _count_pairs(entries.filter(~is_oversized)).select(
        symmetric_pairs, "n_baskets"
    )
    if not entries.filter(is_oversized).isEmpty():
        counts = _merge_oversized_baskets(counts, entries.filter(is_oversized), n)

    frequencies = shuffle_if_large(frequencies)
    top_partners = _rank_top_partners(counts, n).join(frequencies, "item_id", "left")
    confidence = F.col("n_baskets") / F.col("freq")
    return lookup(
        top_partners, frequencies.toDF("partner_id", "partner_freq"), "partner_id"
    ).select(
        *_PAIR_KEY,
        "partner_rank",
        "n_baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("partner_freq") / count_baskets(all_entries))).alias(
            "lift"
        ),
    )


def item_pair_affinity(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """List the `n` items most often bought together with each item.

    Unlike association rules, this needs no minimum support beyond two shared baskets, so it covers
    slow-moving items.
    """
    return find_top_partners(bought(Extracts(spark, source_dir)["pos_lines"]), n)


def _rank_top_partners(counts: DataFrame, n: int) -> DataFrame:
    partners = counts.filter(F.col("n_baskets") >= MIN_SHARED_BASKETS)
    order = [F.desc("n_baskets"), "partner_id"]
    return top_n_per_group(partners, ["item_id"], order, n, "partner_rank")


def _count_pairs(entries: DataFrame) -> DataFrame:
    """Count co-occurrences in regular baskets for pairs with `item_id` < `partner_id`.

    Each pair is generated once from its basket's sorted items. Partitions are sized by pair count.
    """
    n_pairs = entries.agg(total(F.col("basket_size") - 1)).first()[0] / 2
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        repartition_by_size(entries, n_pairs, "transaction_id")
        .groupBy("transaction_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_id"))
        .select("item_id", F.explode(later_items).alias("partner_id"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("n_baskets"))
    )


def _count_cooccurrences(entries: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the baskets of any size that each item shares with each of `partners`.

    On both inputs, `basket_size` must be the number of partners in the basket.
    """
    partners = partners.withColumnRenamed(*_PAIR_KEY)
    pairs = join_in_blocks(
        entries, partners, ["transaction_id"], "basket_size", "partner_id"
    )
    return pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("n_baskets"))


def _merge_oversized_baskets(
    counts: DataFrame, entries: DataFrame, n: int
) -> DataFrame:
    """Merge regular-basket `counts` and oversized-basket `entries` into each item's top `n`.

    Intermediate counts are lower bounds; the counts of the final top `n` are exact.
    """
    oversized = _OversizedBaskets(entries, n)
    candidates = materialize(oversized.contenders(materialize(counts)))
    shared, deferred_leaders = oversized.look_up(candidates)
    top_partners = oversized.best_of(candidates, shared)
    lower_id = None
    for upper_id in oversized.round_ends():
        pending = materialize(
            oversized.unsettled(top_partners, lower_id)
            .union(deferred_leaders)
            .distinct()
        )
        if pending.isEmpty():
            break
        top_partners = oversized.best_of(
            candidates, oversized.pair(pending, lower_id, upper_id), top_partners
        )
        lower_id = upper_id
    return top_partners.select(*_PAIR_COUNT_COLUMNS)


class _OversizedBaskets:
    """Oversized baskets with each item equivalence class reduced to its smallest id, the `leader`.

    An item's `reach` is the number of oversized baskets containing it, an upper bound on what they
    add to any of its pair counts. `n_giant` is the number of oversized baskets two leaders share.
    """

    def __init__(self, entries: DataFrame, n: int):
        baskets_hash = fingerprint("transaction_id").alias("baskets")
        reach = F.count("*").alias("reach")
        items = entries.groupBy("item_id").agg(baskets_hash, reach)
        leaders = items.groupBy("baskets").agg(F.min("item_id").alias("leader"))
        members = materialize(
            lookup(items, leaders, "baskets").select("item_id", "leader", "reach")
        )
        self._n = n
        self._twins = members
        self._leaders = members.filter("item_id = leader")
        self._partner_twins = members.toDF(
            "partner_id", "partner_leader", "partner_reach"
        )
        leader_entries = entries.join(self._leaders, "item_id", "left_semi")
        self._entries = materialize(basket_entries(leader_entries))

    def contenders(self, counts: DataFrame) -> DataFrame:
        """Return the regular-basket pairs that are in, or could still reach, an item's top `n`."""
        nth_partner = _rank_top_partners(counts, self._n).filter(
            F.col("partner_rank") == self._n
        )
        pairs = lookup(
            counts,
            nth_partner.select("item_id", F.col("n_baskets").alias("bar")),
            "item_id",
        )
        pairs = lookup(
            lookup(pairs, self._twins, "item_id"), self._partner_twins, "partner_id"
        )
        upper_bound = F.col("n_baskets") + F.least(
            F.zeroifnull("reach"), F.zeroifnull("partner_reach")
        )
        candidates = pairs.filter(
            upper_bound >= F.coalesce("bar", F.lit(MIN_SHARED_BASKETS))
        )
        return candidates.select(*_PAIR_COUNT_COLUMNS, *_LEADER_PAIR_KEY)

    def look_up(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate leader-pair counts, and the leaders skipped as `pair` is cheaper."""
        leader_pairs = materialize(
            candidates.select(*_LEADER_PAIR_KEY).dropna().distinct()
        )
        entries = self._entries.withColumnRenamed("item_id", "leader")
        avg_sizes = entries.groupBy("leader").agg(
            F.avg("basket_size").alias("usual_size")
        )
        costs = materialize(
            leader_pairs.groupBy("leader").count().join(avg_sizes, "leader")
        )
        use_lookup = F.col("count") <= F.col("usual_size")
        lookup_leaders = costs.filter(use_lookup).select("leader", "count")
        sides = [
            lookup(side, lookup_leaders, "leader", "inner")
            for side in (entries, leader_pairs)
        ]
        probes = join_in_blocks(*sides, ["leader"], "count", "partner_leader")
        partner_entries = self._entries.withColumnRenamed("item_id", "partner_leader")
        matches = probes.join(
            partner_entries, ["transaction_id", "partner_leader"], "left_semi"
        )
        shared = matches.groupBy(*_LEADER_PAIR_KEY).agg(F.count("*").alias("n_giant"))
        return shared, costs.filter(~use_lookup).select("leader")

    def round_ends(self) -> list[int]:
        """Return ascending leader id boundaries for search rounds of increasing size."""
        quantiles, quantile = [], FIRST_ROUND / self._leaders.count()
        while quantile < 1:
            quantiles.append(quantile)
            quantile *= ROUND_GROWTH_FACTOR
        boundaries = [F.percentile_approx("leader", quantile) for quantile in quantiles]
        return sorted(set(self._leaders.agg(F.max("leader"), *boundaries).first()))

    def unsettled(self, top_partners: DataFrame, lower_id: int | None) -> DataFrame:
        """Return the leaders of items whose top `n` could still gain a partner above `lower_id`."""
        count, reach = F.col("n_baskets"), F.col("reach")
        nth_partner = top_partners.filter(F.col("partner_rank") == self._n)
        may_lose_tie = (count == reach) & _is_above("partner_id", lower_id)
        items = self._twins.filter(reach >= MIN_SHARED_BASKETS).join(
            nth_partner, "item_id", "left"
        )
        return items.filter((F.zeroifnull(count) < reach) | may_lose_tie).select(
            "leader"
        )

    def pair(
        self, pending: DataFrame, lower_id: int | None, upper_id: int
    ) -> DataFrame:
        """Count co-occurrences of `pending` leaders with leaders in (`lower_id`, `upper_id`]."""
        in_round = _is_above("item_id", lower_id) & (F.col("item_id") <= upper_id)
        partners = self._entries.filter(in_round)
        sizes = partners.groupBy("transaction_id").agg(
            F.count("*").alias("basket_size")
        )
        pending_entries = self._entries.join(
            pending.toDF("item_id"), "item_id", "left_semi"
        )
        sides = [
            lookup(side.drop("basket_size"), sizes, "transaction_id", "inner")
            for side in (pending_entries, partners)
        ]
        return _count_cooccurrences(*sides).toDF(*_LEADER_PAIR_KEY, "n_giant")

    def best_of(
        self, candidates: DataFrame, shared: DataFrame, *earlier: DataFrame
    ) -> DataFrame:
        """Add the `shared` counts, merge in `earlier` results and materialize the top partners."""
        shared = materialize(shared)
        total_count = F.col("n_baskets") + F.zeroifnull("n_giant")
        regular_pairs = lookup(candidates, shared, _LEADER_PAIR_KEY).withColumn(
            "n_baskets", total_count
        )

        # Keep n + 1 rows, since an item may rank among its own leader's top partners.
        limit = self._n + 1
        order = [F.desc("n_giant"), "partner_id"]
        first_members = top_n_per_group(
            self._partner_twins, ["partner_leader"], order[1:], limit, "place"
        )
        partners = shared.join(first_members, "partner_leader")
        partners = top_n_per_group(partners, ["leader"], order, limit, "place")
        oversized_pairs = lookup(self._twins, partners, "leader", "inner").filter(
            "item_id != partner_id"
        )

        parts = [
            regular_pairs,
            oversized_pairs.withColumnRenamed("n_giant", "n_baskets"),
            *earlier,
        ]
        counts = union_all(part.select(*_PAIR_COUNT_COLUMNS) for part in parts).groupBy(
            *_PAIR_KEY
        )
        return materialize(
            _rank_top_partners(
                counts.agg(F.max("n_baskets").alias("n_baskets")), self._n
            )
        )


def _is_above(column: str, bound: int | None) -> Column:
    return F.lit(True) if bound is None else F.col(column) > bound
