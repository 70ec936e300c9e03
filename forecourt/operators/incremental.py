"""State tables that are updated incrementally, one load at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from forecourt.functions.listing import normalize_ad_url
from forecourt.operators.dedupe import dedupe_by_fingerprint, link_key
from forecourt.operators.history import get_ad_sightings
from forecourt.sources.state import AppendTable, KeyedTable
from forecourt.sources.storage import materialize, releases_scratch

_AD_STATE = ("record_id", "source", "title", "price", "mileage_km")


class IncrementalMerge:
    """Incrementally deduplicates listings by link and then by fingerprint, regardless of arrival order.

    A link duplicate can be dropped permanently. A fingerprint duplicate may be promoted later, if the row that
    outranks it is superseded on its link. Every link winner is therefore stored, keyed by link in ``link_holders``
    and by fingerprint in ``contenders``. A load reads only its own links and fingerprints, plus the candidates
    for fingerprints whose survivor it supersedes.
    """

    def __init__(
        self,
        template: DataFrame,
        state_dir: str,
        order: Sequence[str],
        scope: Sequence[str] = (),
    ):
        """``template`` provides the schema of each load: cleaned listings with their ``fingerprint``."""
        spark = template.sparkSession
        self._order = list(order)
        self._scope = list(scope)
        link_winner_schema = template.select(
            *scope, "link", *order, "fingerprint"
        ).schema
        self._holders = KeyedTable(
            spark, f"{state_dir}/link_holders", [*scope, "link"], link_winner_schema
        )
        self._contenders = KeyedTable(
            spark,
            f"{state_dir}/contenders",
            [*scope, "fingerprint", *order],
            template.schema,
        )
        self.merged = KeyedTable(
            spark, f"{state_dir}/merged", [*scope, "fingerprint"], template.schema
        )

    @releases_scratch
    def apply(self, version: int, listings: DataFrame) -> None:
        """Apply a load idempotently. It becomes visible in ``merged`` only once it is complete."""
        if version <= self.merged.latest_version():
            return
        row_keys = [*self._scope, *self._order]
        fingerprint_keys = self.merged.keys
        link_winners = materialize(self._new_link_winners(listings, version))
        added = link_winners.drop("displaced")
        superseded = link_winners.filter(col("displaced").isNotNull()).select(
            *self._scope, "displaced.*"
        )
        previous_survivors = materialize(
            self.merged.read(
                added.select(*fingerprint_keys).union(
                    superseded.select(*fingerprint_keys)
                )
            )
        )
        invalidated_keys = previous_survivors.join(
            superseded, row_keys, "left_semi"
        ).select(*fingerprint_keys)
        candidates = previous_survivors.unionByName(
            self._contenders.read(invalidated_keys, before=version)
        ).join(superseded, row_keys, "left_anti")
        survivors = dedupe_by_fingerprint(
            candidates.unionByName(added), self._order, self._scope
        )

        self._holders.redo(version, added.filter(col("link").isNotNull()))
        self._contenders.redo(
            version, _with_tombstones(added, superseded), col("removed")
        )
        self.merged.update(
            version, _with_tombstones(survivors, invalidated_keys), col("removed")
        )

    def _new_link_winners(self, listings: DataFrame, version: int) -> DataFrame:
        """Return the listings that newly rank first for their link, with any superseded stored row in ``displaced``."""
        sort_key = struct(*self._order)
        row_identity = struct(*self._order, "fingerprint")
        previous_winners = self._holders.read(listings, before=version).withColumn(
            "displaced", row_identity
        )
        return (
            listings.unionByName(previous_winners, allowMissingColumns=True)
            .groupBy(*link_key(self._order), *self._scope)
            .agg(
                min_by(struct(*listings.columns), sort_key).alias("first"),
                F.min("displaced").alias("displaced"),
            )
            .select("first.*", "displaced")
            .filter(~col("displaced").eqNullSafe(row_identity))
        )


class CurrentAds:
    """Maintains one summary per ad, and tracks processed record IDs to avoid double counting."""

    def __init__(self, template: DataFrame, state_dir: str):
        spark = template.sparkSession
        self._seen = KeyedTable(
            spark,
            f"{state_dir}/seen_records",
            ["record_id"],
            template.select("record_id").schema,
        )
        self._without_link = AppendTable(
            spark, f"{state_dir}/without_link", template.schema
        )
        self.current = KeyedTable(
            spark, f"{state_dir}/current", ["link"], summarize_ads(template).schema
        )

    @releases_scratch
    def apply(self, version: int, records: DataFrame) -> None:
        """Apply a load of distinct records. It becomes visible in ``current`` only once it is complete."""
        if version <= self.current.latest_version():
            return
        new_records = materialize(
            records.join(
                self._seen.read(records, before=version), "record_id", "left_anti"
            )
        )
        self._seen.redo(version, new_records)
        self._without_link.redo(
            version, new_records.filter(normalize_ad_url(col("link")).isNull())
        )
        sightings = get_ad_sightings(new_records)
        self.current.update(
            version,
            combine_ads(
                self.current.read(sightings).unionByName(summarize_ads(sightings))
            ),
        )


def summarize_ads(sightings: DataFrame) -> DataFrame:
    """Convert each sighting to an ad summary with its state, first and last seen times, and a count of 1."""
    timestamp_cols = [
        col("seen_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    return sightings.select(
        "link", *_AD_STATE, *timestamp_cols, lit(1).cast("bigint").alias("sightings")
    )


def combine_ads(summaries: DataFrame) -> DataFrame:
    """Merge summaries of the same link. The merge is commutative and associative."""
    return (
        summaries.groupBy("link")
        .agg(
            max_by(struct(*_AD_STATE), struct("last_seen", "record_id")).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .select("link", "latest.*", "first_seen", "last_seen", "sightings")
    )


def _with_tombstones(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    tombstones = deletes.withColumn("removed", lit(True))
    return rows.withColumn("removed", lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
