"""Recommend listings to guests using item-based collaborative filtering.

Two listings are linked each time a guest visits them consecutively. Each visited listing distributes a unit weight
between its links and a popularity prior from the guest's peers: the guests with the same favourite city.
The prior's share shrinks as a listing gains links. Its strength is fitted to the links themselves, so chance
co-occurrences don't outweigh it. Global popularity is the fallback when both run out of candidates.

Guests are never compared pairwise, and each visit is paired only with the guest's previous and next visit.

Links aren't pruned, so a guest has hundreds of candidates: too many to shuffle as rows. Guests are partitioned into
blocks instead. Each block receives its links and city popularity once, as numeric arrays, and emits only each guest's
top k. An account with more listings than fit in a block is scored with joins, distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import lower_case
from lodgemart.functions.money import safe_divide
from lodgemart.learning.shrinkage import shrunk_mean
from lodgemart.learning.voting import RECOMMENDATION_SCHEMA, TopKRanker
from lodgemart.llm.tasks import ship_package
from lodgemart.models.bookings import stays
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordered import OrderedGroups
from lodgemart.operators.skew import find_hot_keys, repartition_for_explode
from lodgemart.sources.scratch import materialize, scratch_scope

# Candidate strengths of the peer prior, in pseudo-links. The one with the best leave-one-out likelihood is used.
PEER_PRIOR_STRENGTHS = tuple(4**power for power in range(9))
# An array can be as long as the catalogue, so block size scales with the catalogue to keep replicated data
# proportional to the visit count. Neither setting affects the result.
FEWEST_BLOCK_VISITS = 25_000
LISTINGS_PER_BLOCK_VISIT = 8

_VISIT_KEYS = ["guest_id", "property_id"]
_LINK_KEYS = ["source", "listing"]
_POPULARITY_KEYS = ["home", "listing"]


def recommend_listings(
    bookings: DataFrame, dim_property: DataFrame, top_k: int = 5
) -> DataFrame:
    """Recommend `top_k` bookable, unvisited listings to every guest with a booking, ranked by `place`.

    `shared_stays` counts the links from the guest's visited listings to the recommended one. `peer_guests` is the
    number of guests with the same favourite city, `peer_city`, who have stayed at that listing.
    """
    last_stays = (
        stays(bookings)
        .dropna(subset=_VISIT_KEYS)
        .groupBy(*_VISIT_KEYS)
        .agg(F.max("check_in_date").alias("last_stay"))
    )
    with scratch_scope(bookings.sparkSession) as persist_result:
        last_stays = materialize(last_stays)
        listings = materialize(_index_listings(dim_property, last_stays))
        num_listings, num_bookable = listings.agg(
            F.count("*"), F.count_if("is_bookable")
        ).first()
        visits = materialize(
            lookup_join(last_stays, listings, ["property_id"], "inner").drop(
                "property_id", "is_bookable"
            )
        )
        favourite_cities = materialize(_get_favourite_cities(visits))
        ordered_visits = materialize(
            lookup_join(
                _sequence_visits(visits),
                favourite_cities,
                ["guest_id"],
                keys_from=visits,
            )
        )
        popularity = materialize(
            _compute_city_popularity(
                ordered_visits.filter(F.col("listing") <= num_bookable)
            )
        )

        transitions = materialize(_steps(ordered_visits))
        links = materialize(
            transitions.groupBy(*_LINK_KEYS).agg(F.sum("count").alias("links"))
        )
        degrees = materialize(
            links.groupBy("source").agg(F.sum("links").alias("degree"))
        )
        ranker = TopKRanker(
            num_listings,
            num_bookable,
            _fit_peer_strength(transitions, links, degrees, popularity),
            top_k,
        )

        block_size = max(FEWEST_BLOCK_VISITS, num_listings // LISTINGS_PER_BLOCK_VISIT)
        regular = ordered_visits.filter(F.col("total") <= block_size)
        oversized = ordered_visits.filter(F.col("total") > block_size)
        block_visits = regular.select("guest_id", *_POPULARITY_KEYS).unionByName(
            _get_cold_start_guests(bookings, ordered_visits)
        )
        recommendations = _recommend_in_blocks(
            block_visits, links, popularity, ranker, block_size
        )
        if not oversized.isEmpty():
            recommendations = recommendations.unionByName(
                _recommend_with_joins(
                    materialize(oversized), links, degrees, popularity, ranker
                )
            )
        with_property_ids = lookup_join(
            materialize(recommendations),
            listings.select("listing", "property_id"),
            ["listing"],
        )
        explanation_cols = [
            "shared_stays",
            F.col("home").alias("peer_city"),
            "peer_guests",
        ]
        return persist_result(
            with_property_ids.select(
                "guest_id", "place", "property_id", *explanation_cols
            )
        )


def _index_listings(dim_property: DataFrame, last_stays: DataFrame) -> DataFrame:
    """Give current listings two 1-based indices: `id_order` by id, and `listing` with bookable, most visited first."""
    current = dim_property.filter("is_current").select(
        "property_id",
        lower_case("city").alias("city"),
        F.expr("(NOT is_deleted AND NOT status <=> 'inactive') IS TRUE").alias(
            "is_bookable"
        ),
    )
    listings = materialize(
        current.join(last_stays.groupBy("property_id").count(), "property_id", "left")
    )
    listings = listings.selectExpr(
        "*", "1 AS one", "IF(is_bookable, -coalesce(count, 0), 1) AS shortfall"
    )
    for index_col, order_by in (
        ("id_order", ["property_id"]),
        ("listing", ["shortfall", "property_id"]),
    ):
        numbered = OrderedGroups([], order_by).scan(listings, weight="one")
        listings = numbered.select(
            *listings.columns, F.col("running").cast("int").alias(index_col)
        )
    return listings.drop("count", "one", "shortfall")


def _sequence_visits(visits: DataFrame) -> DataFrame:
    """Add each visit's row number (`running`), the guest's `total` visits, and the `previous` and `next` listing."""
    by_guest = OrderedGroups(
        ["guest_id"], ["last_stay", "id_order"], find_hot_keys(visits, ["guest_id"])
    )
    scanned = by_guest.scan(
        visits.drop("city").withColumn("one", F.lit(1)),
        neighbours=["listing"],
        weight="one",
    )
    return scanned.withColumns(
        {side: F.col(side)["listing"] for side in ("previous", "next")}
    ).drop("last_stay", "one")


def _get_favourite_cities(visits: DataFrame) -> DataFrame:
    """Return the city where each guest has visited the most listings, breaking ties by the latest stay."""
    sort_key = F.struct(F.count("*"), F.max("last_stay"), "city").alias("fondness")
    cities = visits.dropna(subset="city").groupBy("guest_id", "city").agg(sort_key)
    return cities.groupBy("guest_id").agg(F.max("fondness")["city"].alias("home"))


def _get_cold_start_guests(bookings: DataFrame, visits: DataFrame) -> DataFrame:
    """Return a placeholder visit to sentinel listing 0 for each guest with no stay at a known listing."""
    guests = (
        bookings.select("guest_id")
        .dropna()
        .distinct()
        .join(visits.filter("running = 1"), "guest_id", "left_anti")
    )
    return materialize(guests).selectExpr(
        "guest_id", "CAST(NULL AS STRING) AS home", "0 AS listing"
    )


def _compute_city_popularity(visits: DataFrame) -> DataFrame:
    """Count `peer_guests` per listing and total `peer_visits` for each favourite city. A null city covers all guests."""
    exploded = visits.withColumn(
        "home", F.explode(F.array_distinct(F.array("home", F.lit(None))))
    )
    counts = materialize(
        exploded.groupBy(*_POPULARITY_KEYS, "id_order").agg(
            F.count("*").alias("peer_guests")
        )
    )
    totals = materialize(
        counts.groupBy("home").agg(F.sum("peer_guests").alias("peer_visits"))
    )
    return lookup_join(
        counts, totals, ["home"], nulls_match=True, spread_by=["listing"]
    )


def _steps(visits: DataFrame) -> DataFrame:
    """Count the transitions between `source` and `listing`, in either direction, per favourite city."""
    transitions = visits.selectExpr(
        "home", "listing AS source", "explode(array(previous, next)) AS listing"
    )
    return transitions.dropna(subset="listing").groupBy("home", *_LINK_KEYS).count()


def _fit_peer_strength(
    transitions: DataFrame, links: DataFrame, degrees: DataFrame, popularity: DataFrame
) -> int:
    """Return the prior strength that maximises the leave-one-out likelihood of the transitions."""
    with_counts = lookup_join(
        lookup_join(transitions, links, _LINK_KEYS),
        degrees,
        ["source"],
        keys_from=transitions,
    )
    with_popularity = lookup_join(
        with_counts,
        popularity,
        _POPULARITY_KEYS,
        "inner",
        nulls_match=True,
        keys_from=transitions,
    )
    peer_prior = (F.col("peer_guests") - 0.5) / F.col("peer_visits")
    probs = (
        shrunk_mean(F.col("links") - 1, F.col("degree") - 1, peer_prior, strength)
        for strength in PEER_PRIOR_STRENGTHS
    )
    log_likelihoods = with_popularity.agg(
        *(F.sum(F.col("count") * F.log(prob)) for prob in probs)
    ).first()
    return max(
        zip(
            (log_likelihood or 0 for log_likelihood in log_likelihoods),
            PEER_PRIOR_STRENGTHS,
        )
    )[1]


def _recommend_in_blocks(
    visits: DataFrame,
    links: DataFrame,
    popularity: DataFrame,
    ranker: TopKRanker,
    block_size: int,
) -> DataFrame:
    """Compute each guest's recommendations in blocks of about `block_size` visits.

    Each city gets a contiguous range sized by its visit count, and guests are hashed into their city's range.
    A large city therefore spans several blocks, while small cities share one.
    """
    city_ranges = OrderedGroups([], ["home"]).scan(
        visits.groupBy("home").count(), weight="count"
    )
    city_ranges = materialize(
        city_ranges.selectExpr("home", "running - count AS start", "count")
    )
    partitioned = lookup_join(
        visits, city_ranges, ["home"], nulls_match=True, spread_by=["guest_id"]
    )
    partitioned = partitioned.selectExpr(
        f"(start + pmod(xxhash64(guest_id), count)) div {block_size} AS block",
        *visits.columns,
    )

    block_sources = repartition_for_explode(
        partitioned.selectExpr("block", "listing AS source").distinct(), "source"
    )
    link_arrays = block_sources.join(
        _build_link_arrays(links, ranker.bookable).hint("merge"), "source"
    )
    blocks = F.explode(
        F.expr(
            f"sequence(start div {block_size}, (start + count - 1) div {block_size})"
        )
    )
    popularity_arrays = lookup_join(
        _build_popularity_arrays(popularity, block_size),
        city_ranges,
        ["home"],
        "inner",
        nulls_match=True,
    )
    popularity_arrays = popularity_arrays.withColumn("block", blocks).drop(
        "start", "count"
    )
    arrays = popularity_arrays.unionByName(link_arrays, allowMissingColumns=True)
    ship_package(visits.sparkSession)
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    grouped_visits, arrays = (
        df.toDF(*df.columns).groupBy("block") for df in (partitioned, arrays)
    )
    return grouped_visits.cogroup(arrays).applyInArrow(
        lambda left, right: ranker.suggest(left, right), RECOMMENDATION_SCHEMA
    )


def _build_link_arrays(links: DataFrame, num_bookable: int) -> DataFrame:
    """Return each source's `degree` and its linked bookable `listings` with their `counts`, by descending count."""
    link = F.when(
        F.col("listing") <= num_bookable,
        F.struct(F.col("links").cast("int").alias("links"), "listing"),
    )
    ranked = F.sort_array(F.collect_list(link), asc=False).alias("ranked")
    sources = (
        repartition_for_explode(links, "source")
        .groupBy("source")
        .agg(F.sum("links").alias("degree"), ranked)
    )
    return sources.selectExpr(
        "source", "degree", "ranked.listing AS listings", "ranked.links AS counts"
    )


def _build_popularity_arrays(popularity: DataFrame, chunk_size: int) -> DataFrame:
    """Collect each city's `listings`, peer `counts` and `id_orders` into arrays of at most `chunk_size` elements."""
    entries = F.expr(
        "collect_list(struct(listing, int(peer_guests) AS peers, id_order)) AS liked"
    )
    chunks = popularity.groupBy("home", F.expr(f"listing div {chunk_size}")).agg(
        entries
    )
    array_exprs = [
        "liked.listing AS listings",
        "liked.peers AS counts",
        "liked.id_order AS id_orders",
    ]
    return chunks.selectExpr("home", *array_exprs)


def _recommend_with_joins(
    visits: DataFrame,
    links: DataFrame,
    degrees: DataFrame,
    popularity: DataFrame,
    ranker: TopKRanker,
) -> DataFrame:
    """Compute recommendations for guests with so many visits that scoring the full catalogue adds few rows per visit."""
    sources = lookup_join(
        visits.selectExpr("guest_id", "home", "listing AS source"), degrees, ["source"]
    )
    sources = materialize(
        sources.withColumn(
            "weight", 1 / (F.coalesce("degree", F.lit(0)) + ranker.strength)
        )
    )
    prior_weights = materialize(
        sources.groupBy("guest_id").agg(
            (F.sum("weight") * ranker.strength).alias("to_peers")
        )
    )
    bookable_links = links.filter(F.col("listing") <= ranker.bookable)
    guest_links = lookup_join(
        sources, prior_weights, ["guest_id"], spread_by=["source"]
    ).join(bookable_links, "source")
    link_scores = guest_links.selectExpr(
        "guest_id",
        *_POPULARITY_KEYS,
        "links",
        "links * (weight / to_peers) AS vote",
        "true AS is_new",
    )

    all_listings_expr = (
        f"explode(sequence(int(running), {ranker.bookable}, int(total)))"
    )
    seed_visits = visits.filter(F.col("running") <= ranker.bookable)
    candidates = link_scores.union(
        seed_visits.selectExpr("guest_id", "home", all_listings_expr, "0", "0", "true")
    )
    candidates = candidates.union(
        visits.selectExpr("guest_id", *_POPULARITY_KEYS, "0", "0", "false")
    )
    agg_exprs = map(
        F.expr,
        (
            "sum(links) AS shared_stays",
            "sum(vote) AS vote",
            "bool_and(is_new) AS is_new",
        ),
    )
    unvisited = materialize(
        candidates.groupBy("guest_id", *_POPULARITY_KEYS)
        .agg(*agg_exprs)
        .filter("is_new")
    )
    peer_shares = popularity.withColumn(
        "share", safe_divide("peer_guests", "peer_visits")
    )
    scored = lookup_join(
        unvisited, peer_shares, _POPULARITY_KEYS, nulls_match=True
    ).fillna(0)

    # Round so that floating-point summation order can't decide a tie.
    order_by = [
        F.expr("-round(vote + share, 12)"),
        F.expr("IF(peer_guests > 0, 0, listing)"),
        "id_order",
    ]
    rank = (
        F.row_number()
        .over(Window.partitionBy("guest_id").orderBy(*order_by))
        .alias("place")
    )
    return scored.select(
        "guest_id", *_POPULARITY_KEYS, rank, "shared_stays", "peer_guests"
    ).filter(F.col("place") <= ranker.count)
