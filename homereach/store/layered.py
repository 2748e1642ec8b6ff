"""Merge-on-read keyed tables whose upsert cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from homereach.functions.literals import constant_rows
from homereach.model.tables import Table
from homereach.store.record import DoubleBufferedRecord
from homereach.workspace import write_and_count

_MAX_LAYERS = 8


@dataclass(frozen=True)
class LayeredTable:
    """A table that writes each batch as a Parquet layer and merges the layers by key on read.

    ``resolve`` reduces its input to one row per key, and must give the same result whether applied
    all at once or incrementally. When there are too many layers, the newest are compacted with
    older layers of comparable size, so write amplification is only logarithmic.
    """

    spark: SparkSession
    path: str
    table: Table
    resolve: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        return self._resolved(
            DoubleBufferedRecord(self.spark, self.path).read().get("layers", [])
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Replaying the last committed batch is a no-op."""
        record = DoubleBufferedRecord(self.spark, self.path)
        state = record.read()
        if state.get("batch_id") == batch_id:
            return
        layers = state.get("layers", [])
        layers.append(self._write(self.resolve(df), layers))
        if len(layers) > _MAX_LAYERS:
            merge_start = len(layers) - 1
            while merge_start and layers[merge_start - 1]["rows"] <= 2 * sum(
                layer["rows"] for layer in layers[merge_start:]
            ):
                merge_start -= 1
            if merge_start < len(layers) - 1:
                layers[merge_start:] = [
                    self._write(self._resolved(layers[merge_start:]), layers)
                ]
        record.write({"batch_id": batch_id, "layers": layers})

    def _write(self, df: DataFrame, active_layers: list[dict]) -> dict:
        """Write a layer to the first unused directory, reusing those freed by compaction."""
        used_slots = {layer["slot"] for layer in active_layers}
        slot = next(candidate for candidate in count() if candidate not in used_slots)
        return {
            "slot": slot,
            "rows": write_and_count(self.table.conform(df), self._folder(slot)),
        }

    def _resolved(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return constant_rows(self.spark, [], self.table.schema)
        paths = (self._folder(layer["slot"]) for layer in layers)
        df = self.spark.read.schema(self.table.schema).parquet(*paths)
        return df if len(layers) == 1 else self.table.conform(self.resolve(df))

    def _folder(self, slot: int) -> str:
        return f"{self.path}/layer-{slot}"
