"""Names of the tables that jobs write to a workspace."""

INGESTED_LINES = "ingested_lines"
QUARANTINE = "quarantine"
CLEAN_LINES = "clean_lines"
PURCHASE_DAYS = "purchase_days"
LABELS = "labels"
LABEL_SUMMARY = "label_summary"
TEST_PURCHASES = "test_purchases"

BASELINE_FEATURES = "baseline_features"
EXPANDED_FEATURES = "expanded_features"
ENCODING_MEANS = "encoding_means"

STACK_METRICS = "stack_metrics"
MODEL_COMPARISON = "model_comparison"
FEATURE_SET_RUNS = "feature_set_runs"
FEATURE_SET_COMPARISON = "feature_set_comparison"
FEATURE_IMPORTANCE = "feature_importance"
DRIFT_REPORT = "drift_report"
DRIFT_VERDICT = "drift_verdict"
CURRENT_SCORES = "current_scores"

ITEM_VECTORS = "item_vectors"
CANDIDATES = "candidates"
RANKER_WEIGHTS = "ranker_weights"
RANKED_CANDIDATES = "ranked_candidates"
RERANKED_LISTS = "reranked_lists"
FACTORS = "factors"
PAIR_SCORES = "pair_scores"
RANKING_COMPARISON = "ranking_comparison"
RISK_SEGMENTS = "risk_segments"
RETENTION_IMPACT = "retention_impact"
ABLATION = "ablation"
RERANK_PROMPTS = "rerank_prompts"
REPLY_LOG = "reply_log"
HEADLINES = "headlines"

RETENTION_ACTIONS = "retention_actions"
RESPONSES = "responses"
OFFERS = "offers"
RISK_TIERS = "risk_tiers"

STACK = "stack"
CHURN_MODELS = (STACK, "bgnbd", "cox")


def model(model_name: str) -> str:
    """Return the workspace-relative path of a fitted churn model."""
    return f"models/{model_name}"


def scores(model_name: str) -> str:
    """Return the table name for a churn model's test scores."""
    return f"churn_scores_{model_name}"


def chart_table_name(chart_name: str) -> str:
    """Return the table name for a chart in the results report."""
    return f"charts/{chart_name}"
