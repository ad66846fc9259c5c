"""Extract structured columns from raw HTML, which Spark's built-in XML functions can't parse.

Pages are parsed in their input partitions without deduplication. Callers deduplicate the much
smaller parsed output to avoid shuffling HTML, and materialize it with `store_parsed`.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jobsieve.session import configured
from jobsieve.sources import markup
from jobsieve.workspace import materialize

# Pickle the parser module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Parsed Python objects use many times more memory than the source HTML, so results are yielded
# to Spark after roughly this many bytes of HTML, regardless of the input batch size.
MAX_HTML_BATCH_BYTES = 256 * 1024

# Workers also hold the input batch in memory, which by default grows with task size up to 64 MB.
_PARSING_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": MAX_HTML_BATCH_BYTES}

CARDS_SCHEMA = """
    title string,
    cards array<struct<
        attr_id: string, hrefs: array<string>, card_text: string,
        company_text: string, location_text: string
    >>
"""
FORM_LABELS_SCHEMA = (
    "labels array<struct<section: string, label_no: int, text: string>>"
)
CLASS_NAMES_SCHEMA = "classes array<string>"
XML_SCHEMA = "xml string, texts array<string>, spans map<string, array<string>>, hrefs map<int, string>"


def _parse_html(
    pages_df: DataFrame, parser: Callable[[str], dict], schema_ddl: str
) -> DataFrame:
    """Replace ``html`` with the columns extracted by ``parser``, as defined in ``schema_ddl``."""
    passthrough_cols = [name for name in pages_df.columns if name != "html"]
    parsed_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(parsed_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = chunk_bytes = 0
            for stop, page_bytes in enumerate(
                pc.binary_length(batch["html"]).to_pylist(), 1
            ):
                chunk_bytes += page_bytes or 0
                if chunk_bytes >= MAX_HTML_BATCH_BYTES or stop == batch.num_rows:
                    yield batch[start:stop]
                    start, chunk_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            html = batch["html"].dictionary_encode()
            parsed = pa.array(
                [parser(page.as_py()) for page in html.dictionary], arrow_type
            )
            arrays = [
                *batch.select(passthrough_cols).columns,
                *parsed.take(html.indices).flatten(),
            ]
            yield pa.RecordBatch.from_arrays(
                arrays, [*passthrough_cols, *parsed_schema.names]
            )

    return pages_df.mapInArrow(
        parse_batches,
        StructType([*pages_df.select(passthrough_cols).schema, *parsed_schema]),
    )


def store_parsed(rows: DataFrame) -> DataFrame:
    """Materialize rows parsed from HTML, using small Arrow batches to limit worker memory.

    Spark reads the batch size from the session config at execution time, so the plan is
    executed here under a temporary override and the original setting is then restored.
    """
    with configured(rows.sparkSession, _PARSING_CONF):
        return materialize(rows)


def with_cards(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``title`` and ``cards``; both are null if ``html`` is null."""
    return _parse_html(pages_df, markup.read_cards, CARDS_SCHEMA)


def with_form_labels(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with the ``labels`` of the filter form's title and job-type sections."""
    return _parse_html(pages_df, markup.read_form_labels, FORM_LABELS_SCHEMA)


def with_class_names(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with the distinct CSS ``classes`` of the page's elements."""
    return _parse_html(pages_df, markup.read_class_names, CLASS_NAMES_SCHEMA)


def with_xml(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with ``xml``, ``texts``, ``spans`` and ``hrefs``; see `markup.read_as_xml`."""
    return _parse_html(pages_df, markup.read_as_xml, XML_SCHEMA)
