"""Transform search result cards into job records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.functions import cards as card
from jobsieve.functions.urls import build_posting_url
from jobsieve.operators.columns import with_computed_columns
from jobsieve.sources.landed import read_table

# Sort key that orders cards as the collector saw them.
SEEN_ORDER = ["seen_at", "card_id"]

# A run searches each of its locations at increasing distances.
LOCATION_KEY = ["run_id", "candidate_id", "keyword", "search_location"]
SEARCH_KEY = [*LOCATION_KEY, "distance"]

# The columns that `with_job_id` reads.
ID_INPUT_COLUMNS = ["attr_id", "hrefs"]

# The columns that `build_job_records` reads, besides job_id.
RECORD_INPUT_COLUMNS = [
    *SEEN_ORDER,
    "candidate_id",
    "search_location",
    "card_text",
    "company_text",
    "location_text",
    "apply_button",
]


def with_job_id(cards: DataFrame) -> DataFrame:
    """Add ``job_id``, which is null for ads and other cards without an id."""
    return with_computed_columns(cards, job_id=card.job_id())


def get_identified_cards(cards: DataFrame) -> DataFrame:
    """Add ``job_id`` and filter out cards without one."""
    return with_job_id(cards).filter(col("job_id").isNotNull())


def with_fields(cards: DataFrame) -> DataFrame:
    """Add ``title``, ``company``, ``location``, ``is_easy_apply`` and ``zipcode``."""
    lines = col("_lines")
    fields = {
        "title": card.title(lines),
        "company": card.company(lines),
        "location": card.location(lines),
        "is_easy_apply": card.is_easy_apply(),
        "zipcode": card.zipcode(),
    }
    return (
        with_computed_columns(cards, _lines=card.extract_content_lines())
        .withColumns(fields)
        .drop("_lines")
    )


def with_links(cards: DataFrame) -> DataFrame:
    """Add the posting ``url``, ``apply_url`` and apply method (``how``) to cards with a job id."""
    cards_with_url = cards.withColumns(
        {"url": build_posting_url("job_id"), "how": card.classify_apply_method()}
    )
    return cards_with_url.withColumn(
        "apply_url", card.apply_url(col("how"), col("apply_button"))
    )


def build_job_records(cards: DataFrame) -> DataFrame:
    """Add all job history columns to cards with a job id."""
    records = with_links(with_fields(cards))
    return records.withColumns({"id": col("job_id"), "date_extracted": col("seen_at")})


def card_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's job id, where it was found, and the canonical posting URL."""
    cards = get_identified_cards(read_table(spark, data_dir, "job_cards"))
    ids = cards.select(
        "card_id", "job_id", card.found_by().alias("found_by")
    ).distinct()
    return ids.withColumn("url", build_posting_url("job_id"))


def card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title, company, location, easy-apply flag and zip code from each card's text."""
    cards = with_fields(read_table(spark, data_dir, "job_cards"))
    fields = cards.select(
        "card_id", "title", "company", "location", "is_easy_apply", "zipcode"
    )
    return fields.distinct()


def card_apply_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's apply URL, with the job board's redirect unwrapped."""
    cards = with_links(get_identified_cards(read_table(spark, data_dir, "job_cards")))
    return cards.select("card_id", "job_id", "how", "apply_url").distinct()
