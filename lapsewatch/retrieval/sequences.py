"""Purchase sequences, the product vocabulary and padded ID arrays for sequence models.

A sequence has one entry per cleaned line, in purchase order. Full sequences exist only as rows;
arrays are built from a customer's most recent entries, which Spark selects before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
    size,
    when,
)

from lapsewatch.functions.arrays import (
    collect_ordered_list,
    pad_left,
    pad_right,
    drop_last,
)
from lapsewatch.ledger.cleaning import PURCHASE_SORT_KEY
from lapsewatch.ledger.windows import CUSTOMER_KEY, Windows
from lapsewatch.operators.joins import SizedTable, lookup
from lapsewatch.operators.running import assign_dense_ids, with_running_totals
from lapsewatch.operators.skew import HotKeys, apply_per_key
from lapsewatch.operators.top import top_n_per_group
from lapsewatch.settings import DEFAULTS
from lapsewatch.sources.literals import create_dataframe
from lapsewatch.sources.scratch import materialize

# Minimum sequence length required for training (train) and scoring (test).
MIN_SEQUENCE_LENGTHS = {"train": 5, "test": 3}
MAX_SEQUENCE_LENGTH = DEFAULTS.retrieval.recent_purchases
PAD_ID = 0
FIRST_ITEM_ID = 1


def build_purchase_sequences(
    lines: DataFrame, windows: Windows, hot_customers: HotKeys | None = None
) -> DataFrame:
    """Return the zero-indexed entries of train and test sequences that meet the minimum length.

    An earlier window's sequence is a prefix of a later one's, so lines are numbered only once.
    Passing ``hot_customers`` makes the numbering cheaper for all other customers.
    """
    windows = windows.only(*MIN_SEQUENCE_LENGTHS)
    history_flags = {
        window.name: expr(f"int({window.in_history})") for window in windows.members
    }
    entries = (
        windows.any_history(lines)
        .select("customer_id", *PURCHASE_SORT_KEY)
        .withColumns(history_flags)
    )
    numbered = with_running_totals(
        entries, ["customer_id"], PURCHASE_SORT_KEY, list(history_flags), hot_customers
    )

    position = lit(None)
    for name, min_length in MIN_SEQUENCE_LENGTHS.items():
        is_eligible = (col("window_name") == name) & (
            col(f"{name}_total") >= min_length
        )
        position = when(is_eligible, col(f"{name}_through") - 1).otherwise(position)
    return (
        windows.history(numbered)
        .select(*CUSTOMER_KEY, position.alias("seq_no"), "stock_code")
        .filter(col("seq_no").isNotNull())
    )


def compute_sequence_lengths(
    lines: DataFrame, windows: Windows, window_name: str
) -> DataFrame:
    """Return the full sequence ``length`` for each customer who meets the window's minimum."""
    history = windows.only(window_name).any_history(lines)
    lengths = history.groupBy("customer_id").agg(count("*").alias("length"))
    return lengths.filter(col("length") >= MIN_SEQUENCE_LENGTHS[window_name])


def count_training_purchases(
    lines: DataFrame, windows: Windows, hot_customers: HotKeys | None = None
) -> DataFrame:
    """Count the lines (``n_lines``) per customer and product in the training sequences."""

    def count_lines(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "stock_code").agg(count("*").alias("n_lines"))

    pair_counts = materialize(
        apply_per_key(
            windows.only("train").any_history(lines), hot_customers, count_lines
        )
    )
    lengths = pair_counts.groupBy("customer_id").agg(F.sum("n_lines").alias("length"))
    eligible_customers = lengths.filter(
        col("length") >= MIN_SEQUENCE_LENGTHS["train"]
    ).select("customer_id")
    return lookup(pair_counts, eligible_customers, ["customer_id"], "inner")


def build_vocabulary(purchases: DataFrame) -> SizedTable:
    """Materialize a 1-based ``item_id`` for each product in ``purchases``, in stock code order."""
    return SizedTable.of(
        assign_dense_ids(purchases, "stock_code", "item_id", start=FIRST_ITEM_ID)
    )


def get_mask_id(vocabulary: SizedTable) -> int:
    """Return the mask token ID, which follows the last item ID."""
    return FIRST_ITEM_ID + vocabulary.count


def with_reserved_ids(vocabulary: SizedTable) -> DataFrame:
    """Add the 'pad' and 'mask' IDs to the vocabulary and label each row with its ``kind``."""
    reserved = [(PAD_ID, None, "pad"), (get_mask_id(vocabulary), None, "mask")]
    schema = "item_id bigint, stock_code string, kind string"
    items = vocabulary.rows.select("item_id", "stock_code", lit("item").alias("kind"))
    return items.union(create_dataframe(items.sparkSession, reserved, schema))


def get_latest_lines(
    lines: DataFrame, limit: int, order: Sequence[str] = PURCHASE_SORT_KEY
) -> DataFrame:
    """Return each customer's last ``limit`` lines, ranked by ``steps_back`` (0 is the latest)."""
    descending_order = [desc(name) for name in order]
    return top_n_per_group(
        lines, ["customer_id"], descending_order, limit, "steps_back"
    )


def get_latest_lines_in_vocabulary(
    lines: DataFrame, vocabulary: DataFrame | SizedTable, limit: int, min_entries: int
) -> DataFrame:
    """Return each customer's last ``limit`` in-vocabulary lines with their ``item_id``.

    Other lines rank after them with a null ID, so a customer with ``min_entries`` lines retains
    that many rows. This lets callers check sequence length without a second scan of the lines.
    """
    entries = lookup(
        lines.select("customer_id", *PURCHASE_SORT_KEY), vocabulary, ["stock_code"]
    )
    flagged_entries = entries.withColumn("known", col("item_id").isNotNull())
    latest_lines = get_latest_lines(
        flagged_entries, max(limit, min_entries), ["known", *PURCHASE_SORT_KEY]
    )
    return latest_lines.withColumn(
        "item_id", when(col("steps_back") < limit, col("item_id"))
    )


def get_latest_item_ids(
    lines: DataFrame,
    vocabulary: DataFrame | SizedTable,
    limit: int,
    min_entries: int = 1,
) -> DataFrame:
    """Collect the last ``limit`` item ``ids`` of each customer with at least ``min_entries`` lines.

    IDs are oldest first. Out-of-vocabulary products are dropped beforehand, so arrays can be empty.
    """
    ids = array_compact(collect_ordered_list(col("item_id"), -col("steps_back")))
    return (
        get_latest_lines_in_vocabulary(lines, vocabulary, limit, min_entries)
        .groupBy("customer_id")
        .agg(ids.alias("ids"), count("*").alias("entries"))
        .filter(col("entries") >= min_entries)
    )


def get_latest_item_ids_in_window(
    lines: DataFrame,
    windows: Windows,
    window_name: str,
    vocabulary: SizedTable,
    limit: int,
) -> DataFrame:
    """Apply ``get_latest_item_ids`` to the sequences in the given window."""
    history = windows.only(window_name).any_history(lines)
    return get_latest_item_ids(
        history, vocabulary, limit, MIN_SEQUENCE_LENGTHS[window_name]
    )


def pad_sequences(sequences: DataFrame, length: int) -> DataFrame:
    """Right-pad ``ids`` into ``input_ids`` and record the unpadded length as ``n_known``."""
    padded = pad_right(col("ids"), length, _pad_id_literal())
    return sequences.select(
        "customer_id", size("ids").alias("n_known"), padded.alias("input_ids")
    )


def build_scoring_inputs(
    lines: DataFrame,
    windows: Windows,
    vocabulary: SizedTable,
    length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Build right-padded model inputs for each test sequence."""
    return pad_sequences(
        get_latest_item_ids_in_window(lines, windows, "test", vocabulary, length),
        length,
    )


def build_next_item_pairs(
    lines: DataFrame,
    windows: Windows,
    vocabulary: SizedTable,
    length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Build right-padded ``input_ids`` and ``target_ids`` (offset by one) per training sequence."""
    ids = col("ids")
    return get_latest_item_ids_in_window(
        lines, windows, "train", vocabulary, length + 1
    ).select(
        "customer_id",
        pad_right(drop_last(ids), length, _pad_id_literal()).alias("input_ids"),
        pad_right(F.slice(ids, 2, length), length, _pad_id_literal()).alias(
            "target_ids"
        ),
    )


def build_masked_last_pairs(
    lines: DataFrame,
    windows: Windows,
    vocabulary: SizedTable,
    length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Build left-padded training sequences with the last item masked and used as ``target_id``."""
    mask = lit(get_mask_id(vocabulary)).cast("bigint")
    masked = array_append(drop_last(col("ids")), mask)
    return get_latest_item_ids_in_window(
        lines, windows, "train", vocabulary, length
    ).select(
        "customer_id",
        pad_left(masked, length, _pad_id_literal()).alias("input_ids"),
        element_at("ids", -1).alias("target_id"),
    )


def _pad_id_literal() -> Column:
    return lit(PAD_ID).cast("bigint")
