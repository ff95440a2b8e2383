"""Queries over the gen_requests table (prompt requests as received) and the
model_outputs table (the model service's log).

Requests are deduplicated on request_id first: redelivered copies are
identical and must be answered once. The deterministic FirstWordsModel
(first 8 space-separated pieces) stands in for the language model where an
exact answer is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import generation, model_log, waiting
from ledgerlight.operators import requests as checks
from ledgerlight.operators.dedup import distinct_by_key, drop_copies
from ledgerlight.operators.models import FirstWordsModel
from ledgerlight.operators.word_pairs import completion_scores, word_pair_model
from ledgerlight.plans.answers import answer_requests, answer_requests_job as answer_job
from ledgerlight.plans.answers import resume_answers_job as resume_job
from ledgerlight.session import run_folder
from ledgerlight.sources.tables import read_gen_requests, read_model_outputs, read_model_pairs, table_path

TEST_MODEL_PIECES = 8
SAMPLING_SEED = 7
OUTCOMES = ("answered", checks.INVALID_BODY, checks.NO_PROMPT, checks.NOT_A_STRING)


def _outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_model_outputs(spark, table_path(folder, "model_outputs"))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_gen_requests(spark, table_path(folder, "gen_requests"))


def _validated(spark, folder, by_key=False, keep=()):
    """error and prompt per distinct request, plus the `keep` columns.

    Copies are identical, so each row is checked where it is read, before
    the copies are removed: the decoding runs in the scan tasks, spread like
    the input, and the shuffle carries the decoded prompt instead of the
    raw body."""
    checked = checks.validate_prompts(_raw(spark, folder).select("request_id", "body", *keep))
    checked = checked.drop("body")
    return distinct_by_key(checked, "request_id") if by_key else drop_copies(checked)


def requests_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request_id, every column as stored."""
    return drop_copies(_raw(spark, folder))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """body_ok, prompt_kind and prompt per request."""
    parsed = checks.parse_requests(_raw(spark, folder).select("request_id", "body"))
    return drop_copies(parsed.select("request_id", "body_ok", "prompt_kind", "prompt"))


def validate_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The error (or none) and valid prompt per request."""
    return _validated(spark, folder).select("request_id", "error", "prompt")


def generate_text_test_backend(spark: SparkSession, folder: str) -> DataFrame:
    """Completions of the deterministic test model for every valid request.

    The test model is quick, so it runs in the tasks that removed the copies."""
    checked = _validated(spark, folder).select("request_id", "error", "prompt")
    out = generation.generate_text(checked, FirstWordsModel(), max_tokens=TEST_MODEL_PIECES, spread=False)
    return out.select("request_id", "completions")


def generate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Completions sampled from the word-pair model for every valid request; null for the others."""
    model = word_pair_model(read_model_pairs(spark, table_path(folder, "model_pairs")))
    checked = _validated(spark, folder).select("request_id", "error", "prompt")
    out = generation.generate_text(checked, model, temperature=0.7, max_tokens=100, seed=SAMPLING_SEED,
                                   key="request_id", batch_size=4096)
    return out.select("request_id", "completions")


def unlikely_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged completion with its score by the word-pair model; garbled ones score low."""
    return completion_scores(_outputs(spark, folder), read_model_pairs(spark, table_path(folder, "model_pairs")))


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Requests per outcome ('answered' or the error), four rows, zeros kept."""
    outcome = F.coalesce(F.col("error"), F.lit("answered"))
    counts = validated.agg(*[F.count_if(outcome == F.lit(o)).alias(o) for o in OUTCOMES])
    return counts.unpivot([], list(OUTCOMES), "outcome", "request_count")


def response_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests are answered and how many refused for each reason.

    With the test model every valid request is answered, so the outcome
    follows from the check alone and the model need not run."""
    return outcome_counts(_validated(spark, folder))


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests the model service never logged, to be sent again."""
    validated = _validated(spark, folder, by_key=True, keep=("received_at",))
    missing = model_log.unanswered_requests(validated, _outputs(spark, folder))
    return missing.select("request_id", "received_at")


def latest_model_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest attempt per request in the log."""
    return model_log.latest_model_outputs(_outputs(spark, folder))


def first_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Result or error of every logged model call."""
    out = generation.first_completion(_outputs(spark, folder))
    return out.select("request_id", "attempt", "result", "error")


def format_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON response of every logged model call."""
    out = generation.format_responses(generation.first_completion(_outputs(spark, folder)))
    return out.select("request_id", "attempt", "response")


def responses_from_model_log(spark: SparkSession, folder: str) -> DataFrame:
    """Responses rebuilt from the log without calling the model."""
    validated = _validated(spark, folder, by_key=True).select("request_id", "error")
    return model_log.responses_from_model_log(validated, _outputs(spark, folder))


def model_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, retries and missing or empty completions per model in the log."""
    return model_log.model_call_summary(_outputs(spark, folder))


def answer_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch answering job with the test model, writing to a new run folder."""
    return answer_job(spark, table_path(folder, "gen_requests"), run_folder(spark, "answers"),
                      FirstWordsModel(), max_tokens=TEST_MODEL_PIECES)


def resume_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answers from the log, and from the test model where the log has none, in a new run folder."""
    return resume_job(spark, table_path(folder, "gen_requests"), table_path(folder, "model_outputs"),
                      run_folder(spark, "resumed_answers"), FirstWordsModel(), max_tokens=TEST_MODEL_PIECES)


def answer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """How long clients waited for answers, per day and model."""
    received = distinct_by_key(_raw(spark, folder).select("request_id", "received_at"), "request_id")
    return model_log.answer_waits(received, _outputs(spark, folder))


def waiting_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most requests that waited at once, per model and hour."""
    received = distinct_by_key(_raw(spark, folder).select("request_id", "received_at"), "request_id")
    return waiting.waiting_peaks(received, _outputs(spark, folder))


def answer_with_test_model(requests: DataFrame) -> DataFrame:
    """answer_requests with the deterministic test model."""
    return answer_requests(requests, FirstWordsModel(), max_tokens=TEST_MODEL_PIECES)


# Equivalent SQL (DuckDB, tables registered as views under their names) for the
# queries that need no JSON decoding.

REQUESTS_DISTINCT_SQL = "SELECT DISTINCT * FROM gen_requests"

LATEST_MODEL_OUTPUTS_SQL = (
    "SELECT request_id, attempt, model, completions, finished_at FROM model_outputs "
    "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1")

FIRST_COMPLETION_SQL = (
    "SELECT request_id, attempt, "
    "CASE WHEN len(completions) > 0 THEN completions[1] END AS result, "
    "CASE WHEN completions IS NULL OR len(completions) = 0 THEN 'No completion returned' END AS error "
    "FROM model_outputs")

MODEL_CALL_SUMMARY_SQL = (
    "SELECT model, COUNT(*) AS calls, COUNT(DISTINCT request_id) AS requests, "
    "COUNT(*) FILTER (WHERE attempt > 1) AS retries, "
    "COUNT(*) FILTER (WHERE completions IS NULL OR len(completions) = 0) AS no_completion, "
    "COUNT(*) FILTER (WHERE len(completions) > 1) AS several_completions, "
    "COUNT(*) FILTER (WHERE len(completions) > 0 AND completions[1] = '') AS empty_first_completion "
    "FROM model_outputs GROUP BY model")

ANSWER_WAITS_SQL = (
    "SELECT day, model, COUNT(*) AS answers, quantile_disc(wait, 0.5) AS median_wait_us, "
    "quantile_disc(wait, 0.95) AS p95_wait_us, MAX(wait) AS max_wait_us FROM "
    "(SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day, "
    "model, epoch_us(finished_at) - epoch_us(received_at) AS wait "
    "FROM (SELECT DISTINCT request_id, received_at FROM gen_requests) "
    f"JOIN ({LATEST_MODEL_OUTPUTS_SQL}) USING (request_id)) GROUP BY day, model")

UNLIKELY_COMPLETIONS_SQL = """
WITH known AS (SELECT word, next_word, SUM(times) AS times FROM model_pairs GROUP BY ALL),
totals AS (SELECT word, SUM(times) AS all_times FROM known GROUP BY word),
vocabulary AS (SELECT COUNT(*) AS size FROM (SELECT word FROM model_pairs UNION SELECT next_word FROM model_pairs)),
texts AS (SELECT request_id, attempt, unnest(range(1, len(completions) + 1)) AS completion_no,
          unnest(completions) AS completion FROM model_outputs),
lists AS (SELECT *, regexp_extract_all(completion, '[^\x20\x09-\x0D]+') AS words FROM texts),
steps AS (SELECT request_id, attempt, completion_no, unnest(list_concat([''], words[:-2])) AS word,
          unnest(words) AS next_word FROM lists WHERE len(words) > 0)
SELECT request_id, attempt, CAST(completion_no AS INTEGER) AS completion_no,
AVG(ln((coalesce(times, 0) + 1) / (coalesce(all_times, 0) + size))) AS score
FROM steps LEFT JOIN known USING (word, next_word) LEFT JOIN totals USING (word), vocabulary GROUP BY ALL"""
