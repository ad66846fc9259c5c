"""Each corpus pipeline stage removes the expected content and leaves the rest unchanged."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from jobsieve.llm.pieces import decode_documents, load_model
from jobsieve.llm.tables import SCHEMAS, read_documents, store
from tests.llm.corpus import (
    collect_by_id,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, collect_records


def write_corpus(data_dir, docs: list[dict], benchmark: list[dict]) -> str:
    for name, rows in (("documents", docs), ("benchmark", benchmark)):
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = {
        n: generate_text(rng, 40, ["north", "south"][n % 2]) for n in range(200)
    }
    clean_texts[200] = "\n".join(generate_text(rng, 30) for _ in range(1500))
    footer = generate_text(rng, 20)
    benchmark_text = generate_text(rng, 25)
    unique_line = generate_text(rng, 30)
    clean_texts[0] += f"\n{footer}"
    dropped_by_stage = {
        "language_id": {
            300: generate_text(rng, 60, "east"),
            301: None,
            302: "",
            303: "123",
        },
        "line_dedup": {
            310: clean_texts[2],
            311: apply_random_edits(rng, clean_texts[4], 1),
        },
        "simhash_near_dedup": {320: clean_texts[6].upper()},
        "decontamination": {
            330: f"{generate_text(rng, 30)} {apply_random_edits(rng, benchmark_text, 3)}"
        },
    }
    texts = clean_texts | {201: f"{footer}.\n{unique_line}"}
    texts |= {
        n: text
        for stage_texts in dropped_by_stage.values()
        for n, text in stage_texts.items()
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": ["north", "south"][n % 2] if n < 200 else None,
        }
        for n, text in texts.items()
    ]
    rows += [rows[8], {"text": "no id"}]
    data_dir = write_corpus(tmp_path, rows, [{"item_id": 1, "text": benchmark_text}])

    docs, remaining_ids = with_conflicting_columns(
        read_documents(spark, data_dir)
    ), set(texts)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        remaining_ids -= set(dropped_by_stage[name])
        assert docs.dtypes == expected_dtypes
        assert sorted(row["doc_id"] for row in collect_records(docs)) == sorted(
            [8, *remaining_ids]
        ), name
    assert collect_by_id(docs.distinct())[201]["n_chars"] == len(unique_line)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = collect_by_id(decode_documents(encoded.distinct(), load_model()))
    assert {n: row["text"] for n, row in decoded.items()} == clean_texts | {
        201: unique_line
    }


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result.columns == ["doc_id", "n_tokens", "ids"] and not collect_records(
        result
    )
