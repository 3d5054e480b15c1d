"""Tests for LLM prompts and replies. All replies are synthetic; no model is called."""

from lapsewatch.features.items import build_item_catalog
from lapsewatch.plans import names
from lapsewatch.ranking.prompts import rerank_prompts
from lapsewatch.settings import PromptSettings
from tests.helpers import line, make_table

OFFERED_CODES = ["A", "B", "7"]
VALID_REPLIES = {
    '["B", "A"]': ["B", "A"],
    ' \n ["B"]\t': ["B"],
    '["B", "B", "a", "X", " A"]': ["B", "B"],
    '[7, null, true, ["A"], {"A": "B"}, "7"]': ["7"],
    '["\\u0041"]': ["A"],
    "[]": [],
    '```json\n["B"]\n```': ["B"],
    '```\n["B"]': ["B"],
    '````json\n["B"]\n```\nHope this helps.': ["B"],
}
MALFORMED_REPLIES = [
    None,
    "",
    "null",
    '"A"',
    '{"order": ["A"]}',
    "['B']",
    '["B",',
    '["B",]',
    '["B"] is best',
    '["B"]]',
    '["B"],["A"]',
    'Order: ["B"]',
    '["B", NaN]',
    '["B" /* first */]',
    '```["B"]```',
    '```json\n["B"]\n``` or ```\n["A"]\n``` too',
]


def test_prompt_lists_purchases_and_candidates(spark):
    rows = [
        line(code="B", when="2024-01-02 10:00", description=None),
        line(description="50% MUG"),
    ]
    lines_df = make_table(spark, "invoice_lines", rows)
    candidate_rows = [
        (1, 0, 0, 0.9, None),
        (1, 1, 1, 0.0625, "A"),
        (1, 5, 2, -0.1875, "NEW"),
    ]
    candidates_df = make_table(spark, "stored_candidates", candidate_rows)
    prompts_df = rerank_prompts(lines_df, build_item_catalog(lines_df), candidates_df)
    assert prompts_df.first().prompt.split("\n") == [
        "Customer's recent purchases:",
        "- A: 50% MUG",
        "- B: ?",
        "",
        "Candidate products to reorder:",
        "- A: 50% MUG (price=1.00, score=0.062)",
        "- NEW: ? (price=0.00, score=-0.188)",
        "",
        "Return a JSON array of stock_codes in the optimal order.",
    ]
    truncated_row = rerank_prompts(
        lines_df, build_item_catalog(lines_df), candidates_df, PromptSettings(1, 1)
    ).first()
    entries = [
        entry for entry in truncated_row.prompt.split("\n") if entry.startswith("-")
    ]
    assert entries == ["- B: ?", "- A: 50% MUG (price=1.00, score=0.062)"]
