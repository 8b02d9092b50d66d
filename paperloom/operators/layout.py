"""Assemble text blocks from layout detections and OCR words, and compute coverage metrics.

Words are matched to boxes with an equi-join on page and horizontal band. This distributes long documents across
tasks and compares each word only with the boxes in its own band.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from paperloom.functions.boxes import OCR_PADDING, Box, Padding
from paperloom.functions.ids import block_id
from paperloom.functions.times import utc_now
from paperloom.operators.groups import first_per_group, find_hot_keys
from paperloom.schemas import BLOCK_KEY, BOX_COLUMNS, PAGE_KEY
from paperloom.settings import allow_co_partitioned_joins
from paperloom.storage import materialize

# The layout model's class labels, indexed by class_id.
BLOCK_TYPES = ("Text", "Title", "List", "Table", "Figure")
SCORE_THRESHOLD = 0.5

_BAND_HEIGHT = 256
_LAST_BAND = 63
_BAND_KEY = [*PAGE_KEY, "band"]
_BOX_VALUES = [*BOX_COLUMNS, "class_id", "score"]


def block_type(class_id: Column | str = "class_id") -> Column:
    """Return the label for a class ID, or null if the ID is unknown."""
    return get(lit(list(BLOCK_TYPES)), class_id)


def confident_detections(
    detections: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return detections scoring above ``threshold``, dropping duplicates caused by page retries."""
    # Spark treats NaN as greater than any number.
    return detections.filter(
        (col("score") > threshold) & ~isnan("score")
    ).dropDuplicates(BLOCK_KEY)


def crop_regions(
    detections: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    padding: Padding = OCR_PADDING,
) -> DataFrame:
    """Return the labelled, padded and clipped OCR crop region for each confident detection."""
    crop = Box.of().padded(padding).clipped("page_width", "page_height")
    return confident_detections(detections, threshold).select(
        *BLOCK_KEY,
        block_type().alias("block_type"),
        *crop.columns("crop_"),
        crop.area().alias("area"),
    )


def assemble_blocks(
    detections: DataFrame,
    words: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    padding: Padding = OCR_PADDING,
) -> DataFrame:
    """Build one block record per confident detection from the words whose centres lie in its padded box.

    Compute the result under :func:`paperloom.settings.allow_co_partitioned_joins` to shuffle each input only once.
    """
    # Keep columns that vary little within a line adjacent to improve shuffle compression.
    centres = _word_centres(words).select(
        *_BAND_KEY, "line_no", "y", "word_no", "x", "word"
    )
    attach_text = partial(_attach_box_text, threshold=threshold, padding=padding)
    return block_records(
        _apply_by_page(attach_text, _find_hot_pages(words), detections, centres)
    )


def block_records(boxes_with_text: DataFrame) -> DataFrame:
    """Convert detections and their OCR ``text`` to new block index records. Boxes are stored without padding."""
    return boxes_with_text.select(
        block_id().alias("block_id"),
        *BLOCK_KEY,
        struct(*BOX_COLUMNS).alias("box"),
        coalesce("text", lit("")).alias("text"),
        block_type().alias("block_type"),
        col("score").cast("float"),
        lit(False).alias("processed"),
        utc_now().alias("indexed_at"),
    )


def suppress_overlaps(
    detections: DataFrame, threshold: float = SCORE_THRESHOLD, max_iou: float = 0.5
) -> DataFrame:
    """Apply greedy non-maximum suppression, marking each box as ``kept`` or as ``dropped_by`` another box.

    Two boxes conflict if their intersection over union (IoU) exceeds ``max_iou``. Greedy selection is sequential,
    but only within each strip of vertically overlapping boxes on a page.
    """
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("y1", "block_no")
    preceding_max_y2 = F.max("y2").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = sort_array(
        collect_list(struct((-col("score")).alias("rank"), "block_no", *BOX_COLUMNS))
    )

    def find_overlaps(candidates: Column, box: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate: _overlap_exceeds(Box.of(candidate), Box.of(box), max_iou),
        )

    selected_boxes = aggregate(
        "ranked",
        F.slice("ranked", 1, 0),
        lambda acc, box: when(
            size(find_overlaps(acc, box)) == 0, concat(acc, array(box))
        ).otherwise(acc),
    )

    def get_suppression_result(box: Column) -> Column:
        overlapping_blocks = array_remove(
            find_overlaps(col("survivors"), box).block_no, box.block_no
        )
        return struct(
            box.block_no.alias("block_no"),
            get(overlapping_blocks, 0).alias("dropped_by"),
        )

    return (
        confident_detections(detections.filter("x1 < x2 AND y1 < y2"), threshold)
        .withColumn("opens_strip", col("y1") >= preceding_max_y2)
        .withColumn("strip_no", count_if("opens_strip").over(page_window))
        .groupBy(*PAGE_KEY, "strip_no")
        .agg(ranked.alias("ranked"))
        # Explode a single-element array so Spark doesn't recompute the selection for every box.
        .withColumn("survivors", explode(array(selected_boxes)))
        .select(*PAGE_KEY, inline(F.transform("ranked", get_suppression_result)))
        .select(*BLOCK_KEY, isnull("dropped_by").alias("kept"), "dropped_by")
    )


def ocr_coverage(
    detections: DataFrame,
    words: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    padding: Padding = OCR_PADDING,
) -> DataFrame:
    """Count the words in each document that match no box, match multiple boxes, or match only because of padding."""
    is_captured = isnotnull("first_block")
    # Duplicate word rows don't affect these aggregates, so a single groupBy both deduplicates and aggregates.
    return (
        _join_words_to_boxes(
            _word_centres(words),
            confident_detections(detections, threshold),
            padding,
            "left",
        )
        .groupBy(*PAGE_KEY, "word_no", "confidence")
        .agg(
            F.min("block_no").alias("first_block"),
            F.max("block_no").alias("last_block"),
            some(Box.of().contains(col("x"), col("y"))).alias("in_unpadded"),
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_words"),
            count_if(~is_captured).alias("n_lost"),
            count_if(col("first_block") < col("last_block")).alias("n_repeated"),
            count_if(~col("in_unpadded")).alias("n_by_padding"),
            avg(when(is_captured, col("confidence"))).alias("mean_confidence"),
        )
    )


def threshold_sweep(
    detections: DataFrame,
    words: DataFrame,
    n_steps: int = 16,
    padding: Padding = OCR_PADDING,
) -> DataFrame:
    """Compute block counts and word coverage at ``n_steps`` evenly spaced score thresholds, starting at 0.

    A word is captured at thresholds below its best box's score, and repeated below its second-best box's score.
    Words are therefore joined once and counted per box, and only those counts are evaluated at each threshold.
    """
    hot_pages = _find_hot_pages(words)
    scored = _apply_by_page(
        partial(confident_detections, threshold=0.0), hot_pages, detections
    )
    boxes = materialize(scored.select(*BLOCK_KEY, *BOX_COLUMNS, "score"))
    centres = _word_centres(words).select(*PAGE_KEY, "y", "word_no", "x")
    # Each task sorts, joins and aggregates, so double the partition count to halve its input.
    n_partitions = 2 * int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_words = partial(_count_words, padding=padding)
    with allow_co_partitioned_joins(words.sparkSession):
        word_counts = materialize(
            _apply_by_page(
                count_words, hot_pages, boxes, centres, n_partitions=n_partitions
            )
        )
    box_stats = word_counts.unionByName(
        boxes.select("score", lit(1).alias("n_blocks")), allowMissingColumns=True
    )
    thresholds = posexplode(lit([step / n_steps for step in range(n_steps)])).alias(
        "step_no", "threshold"
    )

    def sum_above_threshold(count_col: str) -> Column:
        return zeroifnull(F.sum(when(col("score") > col("threshold"), col(count_col))))

    metrics = (
        box_stats.select("*", thresholds)
        .groupBy("step_no")
        .agg(
            sum_above_threshold("n_blocks").alias("n_blocks"),
            (sum_above_threshold("n_blocks") - sum_above_threshold("n_filled")).alias(
                "n_empty"
            ),
            sum_above_threshold("n_best").alias("n_captured"),
            sum_above_threshold("n_second_best").alias("n_repeated"),
            (sum_above_threshold("n_best") / F.sum("n_best")).alias("recall"),
        )
    )
    steps = detections.sparkSession.range(1).select(thresholds)
    return steps.join(metrics, "step_no", "left").fillna(
        0, ["n_blocks", "n_empty", "n_captured", "n_repeated"]
    )


def flatten_boxes(layouts: DataFrame) -> DataFrame:
    """Flatten nested layout records into one row of coordinates per block, skipping incomplete boxes.

    Each record has a ``doc_id`` and ``pages``, a nested array of ``block_id`` and ``box``. A long document or page
    may span multiple records, with starting offsets given by ``first_page_pos`` and ``first_block_pos``.
    """

    def get_absolute_position(name: str) -> Column:
        offset = col(f"first_{name}") if f"first_{name}" in layouts.columns else lit(0)
        return (offset + col(name)).cast("int").alias(name)

    box = Box.of(col("block.box"))
    return (
        layouts.select("*", posexplode("pages").alias("page_pos", "blocks"))
        .select("*", posexplode("blocks").alias("block_pos", "block"))
        .filter(box.is_whole())
        .select(
            "block.block_id",
            "doc_id",
            get_absolute_position("page_pos"),
            get_absolute_position("block_pos"),
            *box.columns(),
        )
    )


def _find_hot_pages(words: DataFrame) -> list[int]:
    """Return the key hashes of pages with too many word rows for one task, including duplicates."""
    return find_hot_keys(words.groupBy(*PAGE_KEY).count(), PAGE_KEY)


def _apply_by_page(
    transform: Callable[..., DataFrame],
    hot_pages: list[int],
    *tables: DataFrame,
    n_partitions: int | None = None,
) -> DataFrame:
    """Co-partition the tables (boxes first) by page and apply ``transform``, which then needs no further shuffle.

    Pages hashed in ``hot_pages`` are deduplicated and processed separately, partitioned by the transform's finer keys.
    """
    is_hot = xxhash64(*PAGE_KEY).isin(hot_pages)
    repartition_args = [n_partitions, *PAGE_KEY] if n_partitions else PAGE_KEY
    result = transform(
        *(df.filter(~is_hot).repartition(*repartition_args) for df in tables)
    )
    if not hot_pages:
        return result
    boxes, *words = (df.filter(is_hot).distinct() for df in tables)
    # Rebalance the boxes: if they stayed partitioned by document, all of a page's words would go to one task.
    return result.unionByName(transform(boxes.hint("rebalance"), *words))


def _attach_box_text(
    detections: DataFrame, centres: DataFrame, threshold: float, padding: Padding
) -> DataFrame:
    """Return the confident detections with their words concatenated into a ``text`` column."""
    # Hash join with the much smaller boxes as the build side, so words are sorted only for the aggregation.
    boxes = confident_detections(detections, threshold).hint("shuffle_hash")
    block_key = [
        col("box_doc_id").alias("doc_id"),
        col("box_page_no").alias("page_no"),
        "block_no",
    ]
    # The right join yields a null word for empty bands. A null block_no gets no words, like any other null key.
    word_row = when(
        isnotnull("word") & isnotnull("block_no"), struct("word_no", "line_no", "word")
    )
    text_parts = F.transform(
        "words",
        lambda word, i: concat(_separator(get("words", i - 1), word), word.word),
    )
    return (
        _join_words_to_boxes(centres, boxes, padding, "right", _BOX_VALUES)
        # The aggregation sorts the words, which is much faster when the leading key distinguishes a document's blocks.
        .groupBy(xxhash64("box_doc_id", "box_page_no", "block_no"), *block_key)
        .agg(
            sort_array(collect_set(word_row)).alias("words"),
            *(first(name).alias(name) for name in _BOX_VALUES),
        )
        .select(*BLOCK_KEY, *_BOX_VALUES, array_join(text_parts, "").alias("text"))
    )


def _count_words(boxes: DataFrame, centres: DataFrame, padding: Padding) -> DataFrame:
    """Return each non-empty box's ``score`` and the number of words for which it is the best and second-best match.

    Unmatched words are counted in ``n_best`` with a null score.
    """
    region = struct("score", "block_no", *Box.of().padded(padding).columns())
    boxes_by_band = (
        _explode_bands(boxes, padding)
        .groupBy(*_BAND_KEY)
        .agg(sort_array(collect_list(region), False).alias("nearby"))
    )
    containing_boxes = F.filter(
        "nearby", lambda box: Box.of(box).contains(col("x"), col("y"))
    )
    return (
        # Each task buffers its words only once: a sort deduplicates them, and the far fewer boxes are the build side.
        first_per_group(centres, [*PAGE_KEY, "word_no", "x", "y"], ["word_no"])
        .withColumn("band", _band_index(col("y")))
        .join(boxes_by_band.hint("shuffle_hash"), _BAND_KEY, "left")
        .select(*PAGE_KEY, posexplode_outer(containing_boxes).alias("place", "box"))
        .groupBy(*PAGE_KEY, "box.block_no", "box.score")
        .agg(
            count_if(zeroifnull("place") == 0).alias("n_best"),
            count_if(col("place") == 1).alias("n_second_best"),
        )
        .select(
            "score",
            isnotnull("block_no").cast("int").alias("n_filled"),
            "n_best",
            "n_second_best",
        )
    )


def _band_index(y: Column) -> Column:
    """Return the band index for a y coordinate, clamped to the valid range."""
    return least(greatest(y / _BAND_HEIGHT, lit(0)), lit(_LAST_BAND)).cast("int")


def _explode_bands(boxes: DataFrame, padding: Padding) -> DataFrame:
    """Explode each box into one row per band that it overlaps after padding."""
    padded = Box.of().padded(padding)
    return boxes.withColumn(
        "band", explode(sequence(_band_index(padded.y1), _band_index(padded.y2)))
    )


def _join_words_to_boxes(
    centres: DataFrame,
    boxes: DataFrame,
    padding: Padding,
    how: str,
    value_cols: Sequence[str] = BOX_COLUMNS,
) -> DataFrame:
    """Join each word to the key and ``value_cols`` of every box that contains its centre after padding."""
    key_aliases = {column: f"box_{column}" for column in _BAND_KEY}
    regions = _explode_bands(
        boxes.select(*BLOCK_KEY, *value_cols), padding
    ).withColumnsRenamed(key_aliases)
    same_band = [
        col(word_col) == col(box_col) for word_col, box_col in key_aliases.items()
    ]
    return centres.join(
        regions,
        [*same_band, Box.of().padded(padding).contains(col("x"), col("y"))],
        how,
    )


def _word_centres(words: DataFrame) -> DataFrame:
    x = col("x1") / 2 + col("x2") / 2
    y = col("y1") / 2 + col("y2") / 2
    return (
        words.filter("word != ''")
        .withColumns({"x": x, "y": y, "band": _band_index(y)})
        .drop(*BOX_COLUMNS)
    )


def _separator(previous: Column, word: Column) -> Column:
    return (
        when(previous.isNull(), "")
        .when(previous.line_no == word.line_no, " ")
        .otherwise("\n")
    )


def _overlap_exceeds(a: Box, b: Box, max_iou: float) -> Column:
    intersection = Box(
        greatest(a.x1, b.x1), greatest(a.y1, b.y1), least(a.x2, b.x2), least(a.y2, b.y2)
    ).area()
    return intersection > max_iou * (a.area() + b.area() - intersection)
