"""Build language model prompts for reranking each customer's top candidates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, format_string, lit, rint

from lapsewatch.functions.arrays import collect_ordered_list
from lapsewatch.ledger.cleaning import PURCHASE_SORT_KEY
from lapsewatch.operators.joins import lookup
from lapsewatch.operators.top import top_n_per_group
from lapsewatch.retrieval.lists import with_products
from lapsewatch.retrieval.sequences import get_latest_lines
from lapsewatch.settings import DEFAULTS, PromptSettings

# Templates for the prompt and for its purchase and candidate entries.
PROMPT_TEMPLATE = """Customer's recent purchases:
%s

Candidate products to reorder:
%s

Return a JSON array of stock_codes in the optimal order."""
PURCHASE_ENTRY_TEMPLATE = "- %s: %s"
CANDIDATE_ENTRY_TEMPLATE = "- %s: %s (price=%s, score=%.3f)"


def rerank_prompts(
    lines: DataFrame,
    catalog: DataFrame,
    candidates: DataFrame,
    settings: PromptSettings = DEFAULTS.prompts,
) -> DataFrame:
    """Build a ``prompt`` of recent purchases and top candidates per customer with candidates."""
    rank = col("retrieval_rank")
    top_candidates = top_n_per_group(
        with_products(candidates), ["customer_id"], [rank], settings.offer_length
    )
    return (
        lookup(top_candidates, catalog, ["stock_code"])
        .groupBy("customer_id")
        .agg(collect_ordered_list(format_candidate_entry(), rank).alias("entries"))
        .join(recent_purchases(lines, settings), "customer_id", "left")
        .select("customer_id", prompt(col("entries")).alias("prompt"))
    )


def recent_purchases(
    lines: DataFrame, settings: PromptSettings = DEFAULTS.prompts
) -> DataFrame:
    """Format each customer's latest ``purchases`` as newline-separated text, oldest first."""
    sort_cols = [*PURCHASE_SORT_KEY, "description"]
    recent_lines = get_latest_lines(
        lines.select("customer_id", *sort_cols), settings.history_length, sort_cols
    )
    entry = format_string(
        PURCHASE_ENTRY_TEMPLATE, "stock_code", _description_or_placeholder()
    )
    text = array_join(collect_ordered_list(entry, -col("steps_back")), "\n")
    return recent_lines.groupBy("customer_id").agg(text.alias("purchases"))


def format_candidate_entry() -> Column:
    """Format a candidate's prompt entry. Requires the catalog description and price columns."""
    price = coalesce(col("price").cast("string"), lit("0.00"))
    # Round half to even; formatting alone rounds half up. A float times 1000 is exact as a double.
    score = rint(col("score").cast("double") * 1000) / 1000
    return format_string(
        CANDIDATE_ENTRY_TEMPLATE,
        "stock_code",
        _description_or_placeholder(),
        price,
        score,
    )


def prompt(entries: Column) -> Column:
    """Render the prompt from the ``purchases`` column and the candidate ``entries``."""
    return format_string(
        PROMPT_TEMPLATE, coalesce("purchases", lit("")), array_join(entries, "\n")
    )


def _description_or_placeholder() -> Column:
    return coalesce("description", lit("?"))
