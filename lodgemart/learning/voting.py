"""Adding up the votes of one block of guests, inside a task.

A popular listing has too many links to read for each of its guests. So links and tastes are read from the top,
deeper in each pass, until what is unread can't lift another listing among a guest's best. Those that still contend
then look up their remaining links. At worst, where nothing stands out, a guest reads all their links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema

# How many places the first pass reads, how many times more each further one, and how many are in memory at once.
# None of them changes the result.
INITIAL_SEARCH_DEPTH = 8
DEPTH_GROWTH_FACTOR = 16
CANDIDATES_PER_BATCH = 250_000

_RECOMMENDATION_ARROW_SCHEMA = pa.schema(
    {
        "guest_id": pa.string(),
        "home": pa.string(),
        "listing": pa.int32(),
        "place": pa.int32(),
        "shared_stays": pa.int64(),
        "peer_guests": pa.int64(),
    }
)
RECOMMENDATION_SCHEMA = from_arrow_schema(_RECOMMENDATION_ARROW_SCHEMA)
# Scores this close may tie once they are rounded, so no bound tells them apart.
_TIE_TOLERANCE = 1e-11


class _LinkIndex:
    """The links of a block's sources end to end, each source's most frequent first."""

    def __init__(self, arrays: pa.Table, width: int) -> None:
        sources = arrays["source"].to_numpy()
        lengths = pc.list_value_length(arrays["listings"]).to_numpy()
        self.listings = _flatten_to_numpy(arrays["listings"])
        self.counts = _flatten_to_numpy(arrays["counts"])
        self.degree, self.start, self.reach = by_source = np.zeros((3, width), np.int64)
        by_source[:, sources] = (
            arrays["degree"].to_numpy(),
            _start_offsets(lengths),
            lengths,
        )
        pairs = np.repeat(sources.astype(np.int64), lengths) * width + self.listings
        self._width = width
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]

    def beyond(
        self, depth: int, sources: np.ndarray, listings: np.ndarray
    ) -> np.ndarray:
        """How many links lead from each source to its listing, if that is not among its first `depth`."""
        wanted = sources * self._width + listings
        nearest = np.searchsorted(self._pairs[:-1], wanted)
        at = self._order[nearest]
        return self.counts[at] * (
            (self._pairs[nearest] == wanted) & (at >= self.start[sources] + depth)
        )


class _CityPopularity:
    """What the guests of one city like. A tie goes to their listings in the order of the ids, and then by number."""

    def __init__(self, arrays: pa.Table, width: int) -> None:
        listings, counts, id_orders = (
            _flatten_to_numpy(arrays[name])
            for name in ("listings", "counts", "id_orders")
        )
        self.peers, self.head_start = by_listing = np.zeros((2, width), np.int64)
        by_listing[:, listings] = counts, width - id_orders
        self.visits = max(counts.sum(), 1)
        # The unused number 0 stands for all that follow, which have no peers.
        self.ranked = np.append(listings[np.lexsort((id_orders, -counts))], 0)


@dataclass(frozen=True)
class TopKRanker:
    """A vote for `count` of the listings numbered 1 to `known`, of which the first `bookable` can be suggested."""

    known: int
    bookable: int
    strength: int
    count: int

    def suggest(self, visits: pa.Table, arrays: pa.Table) -> pa.Table:
        """The best of each guest in `visits`. Guests of one city who have the same listings are rated once."""
        is_link = pc.field("source").is_valid()
        links = _LinkIndex(arrays.filter(is_link), self.known + 1)
        tastes = arrays.filter(~is_link)
        everyone = visits.group_by(["guest_id", "home"], use_threads=False).aggregate(
            [("listing", "list")]
        )
        found = [_RECOMMENDATION_ARROW_SCHEMA.empty_table()]
        for home in everyone["home"].unique():
            is_here = (
                pc.field("home") == home
                if home.is_valid
                else pc.field("home").is_null()
            )
            guests, taste, tours = (
                everyone.filter(is_here),
                _CityPopularity(tastes.filter(is_here), self.known + 1),
                {},
            )
            tour_of = [
                tours.setdefault(tuple(sorted(own)), len(tours))
                for own in guests["listing_list"].to_pylist()
            ]
            tour, listing, shared = map(
                np.concatenate, zip(*self._deepen(list(tours), links, taste))
            )
            places = np.bincount(tour, minlength=len(tours))
            guest, place = _expand_ranges(0, places[tour_of])
            at = np.argsort(tour, kind="stable")[
                _start_offsets(places)[tour_of][guest] + place
            ]
            whose = guests.select(["guest_id", "home"]).take(guest).columns
            what = [listing[at], place + 1, shared[at], taste.peers[listing[at]]]
            found.append(
                pa.table([*whose, *what], _RECOMMENDATION_ARROW_SCHEMA.names).cast(
                    _RECOMMENDATION_ARROW_SCHEMA
                )
            )
        return pa.concat_tables(found).combine_chunks()

    def _deepen(
        self, tours: list[tuple[int, ...]], links: _LinkIndex, taste: _CityPopularity
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Batches of tour, suggested listing and links to it. A tour's rows lie together, best first."""
        own = np.fromiter(chain.from_iterable(tours), np.int64)
        totals = np.fromiter(map(len, tours), np.int64)
        firsts = _start_offsets(totals)
        is_waiting = np.ones(len(tours), bool)
        depth = max(INITIAL_SEARCH_DEPTH, self.count)
        while len(waiting := np.flatnonzero(is_waiting)):
            places = np.add.reduceat(
                np.minimum(links.reach[own], depth) + 1, firsts
            ) + min(depth, len(taste.ranked))
            for batch in np.split(
                waiting,
                1
                + np.flatnonzero(
                    np.diff(np.cumsum(places[waiting]) // CANDIDATES_PER_BATCH)
                ),
            ):
                voter, at = _expand_ranges(firsts[batch], totals[batch])
                is_settled, tour, listing, shared = self._read(
                    voter, own[at], links, taste, depth
                )
                is_waiting[batch] = ~is_settled
                yield batch[tour], listing, shared
            depth *= DEPTH_GROWTH_FACTOR

    def _read(
        self,
        voter: np.ndarray,
        own: np.ndarray,
        links: _LinkIndex,
        taste: _CityPopularity,
        depth: int,
    ) -> tuple[np.ndarray, ...]:
        """Which tours are settled at `depth`, and their best. `voter` is the tour that each of `own` belongs to.

        A tour is settled if nothing is unread, or if no unmet listing can reach its best and looking up the
        contenders' links is less work than reading on.
        """
        totals = np.bincount(voter)
        weight = 1 / (links.degree[own] + self.strength)
        width = self.known + 1
        pull, tours = weight / (np.bincount(voter, weight) * self.strength)[voter], len(
            totals
        )
        # Whoever has been to n listings finds the best k others of a ranking within its first n + k places.
        peer_depth = np.minimum(totals + depth, len(taste.ranked) - 1)
        peer, rank = _expand_ranges(0, peer_depth)
        reader, at = _expand_ranges(
            links.start[own], np.minimum(links.reach[own], depth)
        )
        overall = _expand_ranges(1, np.minimum(totals + self.count, self.bookable))
        met = [
            (voter[reader], links.listings[at]),
            (peer, taste.ranked[rank]),
            overall,
            (voter, own),
        ]
        pairs, pair = np.unique(
            np.concatenate([who * width + what for who, what in met]),
            return_inverse=True,
        )
        tour, listing = np.divmod(pairs, width)
        is_new = np.bincount(pair[-len(own) :], minlength=len(pairs)) == 0
        shared = np.bincount(pair[: len(at)], links.counts[at], len(pairs))
        votes = np.bincount(
            pair[: len(at)], links.counts[at] * pull[reader], len(pairs)
        )
        score = (votes + taste.peers[listing] / taste.visits) * is_new
        bar = (
            _nth_largest_per_group(score, tour, self.count) * (1 - _TIE_TOLERANCE)
            - _TIE_TOLERANCE
        )

        voter, own, pull = (
            values[links.reach[own] > depth] for values in (voter, own, pull)
        )
        unread_sources = np.bincount(voter, minlength=tours)
        most_added = np.bincount(
            voter, links.counts[links.start[own] + depth] * pull, tours
        )
        contends = is_new & (score + most_added[tour] >= bar[tour])
        is_out_of_reach = (
            most_added + taste.peers[taste.ranked[peer_depth]] / taste.visits < bar
        )
        lookups = np.bincount(tour[contends], minlength=tours) * unread_sources
        is_worth_it = lookups <= np.bincount(voter, links.reach[own] - depth, tours)
        is_settled = (unread_sources == 0) | (is_out_of_reach & is_worth_it)

        kept = contends & is_settled[tour]
        tour, listing, score, shared = (
            values[kept] for values in (tour, listing, score, shared)
        )
        contender, at = _expand_ranges(
            _start_offsets(unread_sources)[tour], unread_sources[tour]
        )
        late = links.beyond(depth, own[at], listing[contender])
        score = score + np.bincount(contender, late * pull[at], len(tour))
        shared = shared + np.bincount(contender, late, len(tour))
        # Rounding keeps the order in which votes were added from deciding a tie.
        order = np.lexsort(
            (listing, -taste.head_start[listing], -np.floor(score * 1e12 + 0.5), tour)
        )
        contenders = np.bincount(tour, minlength=tours)
        best = order[
            _expand_ranges(
                _start_offsets(contenders), np.minimum(contenders, self.count)
            )[1]
        ]
        return is_settled, tour[best], listing[best], shared[best]


def _nth_largest_per_group(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Per consecutive group of values, none negative, its nth greatest; 0 if it has fewer."""
    starts = _start_offsets(np.bincount(group))
    nth, passed = np.zeros((2, len(starts)))
    for _ in range(n):
        greatest = np.maximum.reduceat(values, starts)
        is_greatest = values == greatest[group]
        nth = np.where(passed < n, greatest, nth)
        passed = passed + np.bincount(group[is_greatest])
        values = values * ~is_greatest
    return nth


def _expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For runs of consecutive numbers laid end to end: the run of each element, and its number."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) + (starts - _start_offsets(lengths))[run]


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _flatten_to_numpy(arrays: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(arrays).to_numpy()
