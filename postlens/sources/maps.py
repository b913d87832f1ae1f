"""Readers and writers for GeoJSON maps.

Executors sort the cells before formatting them as features. Writers never hold a full document in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.density import density_sort_order, with_feature
from postlens.session import bulk_listing, shared_dir, get_shuffle_partitions
from postlens.sources.files import FileSystemClient, ScratchDir
from postlens.sources.folders import input_folder_name

FEATURE = (
    "struct<id: string, geometry: struct<coordinates: array<array<array<double>>>>, properties: struct<"
    "title: string, description: string, `stroke-opacity`: double, fill: string, `fill-opacity`: double>>"
)

# Each tile is one document written by a single task, so limit it to 32^4 cells (about a million).
MAX_TILE_DEPTH = 4

_GEOJSON_HEADER = '{\n  "type" : "FeatureCollection",\n  "features" : [\n'
_GEOJSON_FOOTER = "  ]\n}"
_INDENT = "    "


def write_map(cells: DataFrame, path: str, length: int, clockwise: bool = True) -> None:
    """Write ``(geohash, c, p_scaled)`` rows as one indented FeatureCollection, overwriting any existing file.

    Sorted part files are written in parallel and then concatenated. Concatenation time grows with the
    number of cells, so use ``write_tiles`` for maps too large to open as a single document.
    """
    spark = cells.sparkSession
    last_geohash = (
        cells.orderBy("c", F.desc("geohash")).limit(1).select("geohash").scalar()
    )
    indented_json = F.replace(
        F.to_json("feature", {"pretty": "true"}), F.lit("\n"), F.lit(f"\n{_INDENT}")
    )
    separator = F.when(F.col("geohash") == last_geohash, "").otherwise(",")
    features = with_feature(cells.orderBy(*density_sort_order()), length, clockwise)
    serialized_features = features.select(
        F.concat(F.lit(_INDENT), F.trim(indented_json), separator)
    )
    fs_client = FileSystemClient(spark)
    parts_dir = ScratchDir(fs_client, shared_dir(spark), "map-parts")
    serialized_features.write.text(parts_dir.path, compression="none")
    fs_client.join(
        sorted(fs_client.glob(f"{parts_dir.path}/part-*"), key=_part_number),
        path,
        _GEOJSON_HEADER,
        f"{_GEOJSON_FOOTER}\n",
    )
    parts_dir.discard()


def _part_number(path: str) -> int:
    return int(path.rsplit("/", 1)[1].split("-")[1])


def write_tiles(
    cells: DataFrame,
    output_dir: str,
    length: int,
    tile_length: int,
    clockwise: bool = True,
) -> None:
    """Write one FeatureCollection per geohash prefix into ``tile=<prefix>``, overwriting any existing export.

    Each Feature is written on a single line, so tiles can also be read line by line.
    """
    if not max(1, length - MAX_TILE_DEPTH) <= tile_length <= length:
        raise ValueError(
            f"cells of length {length} need tiles that are at most {MAX_TILE_DEPTH} characters shorter"
        )
    FileSystemClient(cells.sparkSession).require_only(output_dir, "tile=*")
    tile_window = Window.partitionBy("tile").orderBy(*density_sort_order())
    line_prefix = F.when(
        F.lag("c").over(tile_window).isNull(), _GEOJSON_HEADER + _INDENT
    ).otherwise(_INDENT)
    line_suffix = F.when(
        F.lead("c").over(tile_window).isNull(), f"\n{_GEOJSON_FOOTER}"
    ).otherwise(",")
    tiled_cells = (
        cells.withColumn("tile", F.substring("geohash", 1, tile_length))
        .repartition(get_shuffle_partitions(cells.sparkSession), "tile")
        .withColumns({"before": line_prefix, "after": line_suffix})
        .sortWithinPartitions("tile", *density_sort_order())
    )
    lines = with_feature(tiled_cells, length, clockwise).select(
        "tile", F.concat("before", F.to_json("feature"), "after")
    )
    writer = lines.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.partitionBy("tile").text(output_dir, compression="none")


def _flatten_features(features: DataFrame) -> DataFrame:
    properties = F.col("feature.properties")
    return features.select(
        F.col("feature.id").alias("geohash"),
        *(name for name in features.columns if name != "feature"),
        *(
            properties[name].alias(name.replace("-", "_"))
            for name in (
                "title",
                "description",
                "stroke-opacity",
                "fill",
                "fill-opacity",
            )
        ),
        F.col("feature.geometry.coordinates")[0].alias("ring"),
    )


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON document as one row per Feature, with its ``feature_no``. Parsing runs in a single task."""
    document = spark.read.json(
        path, f"features array<{FEATURE}>", multiLine=True, mode="FAILFAST"
    )
    features = document.select(F.posexplode("features").alias("position", "feature"))
    return _flatten_features(
        features.select(
            (F.col("position") + 1).cast("bigint").alias("feature_no"), "feature"
        )
    )


def read_tiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a tiled export as one row per Feature, with its ``tile`` and its ``feature_no`` within that tile."""
    with bulk_listing(spark):
        lines = spark.read.text(input_dir, recursiveFileLookup=True)
    features = lines.filter(F.col("value").startswith(_INDENT)).select(
        F.substring_index(input_folder_name(), "=", -1).alias("tile"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line_no"),
        F.from_json(F.rtrim("value", F.lit(",")), FEATURE, {"mode": "FAILFAST"}).alias(
            "feature"
        ),
    )
    position = F.row_number().over(
        Window.partitionBy("tile").orderBy("file_block_start", "line_no")
    )
    return _flatten_features(
        features.select("tile", position.cast("bigint").alias("feature_no"), "feature")
    )
