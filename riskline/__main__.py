"""Command line: ``python -m riskline <command> ...``.

Commands:

* ``clean RAW OUT``     - type raw exam records, clean them, write headed CSV.
* ``load RAW OUT``      - type raw exam records and write one row per record.
* ``train RAW OUTDIR``  - split, cross-validate, tune, evaluate, select, save
  the winner with its metadata, log runs and write the reports.
* ``predict MODEL REQUESTS OUT`` - score JSON requests with a pipeline that
  ``train`` saved.
* ``score TERMS RECORDS OUT [VERSION]`` - score typed exam records with a
  stored term model.

RAW is a landed exam table (parquet, or ``--csv`` for headerless text files).
"""

from __future__ import annotations

import argparse
import logging

from riskline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskline")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("clean")
    p.add_argument("raw")
    p.add_argument("out")
    p.add_argument("--csv", action="store_true")
    p = sub.add_parser("load")
    p.add_argument("raw")
    p.add_argument("out")
    p.add_argument("--csv", action="store_true")
    p = sub.add_parser("train")
    p.add_argument("raw")
    p.add_argument("out_dir")
    p.add_argument("--csv", action="store_true")
    p = sub.add_parser("predict")
    p.add_argument("model")
    p.add_argument("requests")
    p.add_argument("out")
    p = sub.add_parser("score")
    p.add_argument("terms")
    p.add_argument("records")
    p.add_argument("out")
    p.add_argument("version", nargs="?", default="lr-2026-03")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session("riskline")
    if args.command == "clean":
        from riskline.plans.cleaning import run_clean_exam_table

        _, report = run_clean_exam_table(spark, args.raw, args.out, "csv" if args.csv else "parquet")
        print(f"records={report.records} duplicates_removed={report.duplicates_removed} missing_cells_left={report.missing_cells_left} files={report.path}")
    elif args.command == "load":
        from riskline.sources.exams import load_exam_records

        _, report = load_exam_records(spark, args.raw, args.out, "csv" if args.csv else "parquet")
        print(f"rows_read={report.rows_read} records_written={report.records_written}")
    elif args.command == "train":
        from riskline.plans.modelling import run_training

        result = run_training(spark, args.raw, args.out_dir, fmt="csv" if args.csv else "parquet")
        result.comparison.show(truncate=False)
        print(f"selected={result.selected} model={result.model_path}")
    elif args.command == "predict":
        from riskline.plans.modelling import score_with_saved_model
        from riskline.schema import SCORE_REQUEST_SCHEMA

        requests = spark.read.schema(SCORE_REQUEST_SCHEMA).parquet(args.requests)
        score_with_saved_model(requests, args.model).write.mode("overwrite").parquet(args.out)
    elif args.command == "score":
        from riskline.operators.scoring import load_term_models, score_records
        from riskline.schema import MODEL_TERMS_SCHEMA

        models = load_term_models(spark.read.schema(MODEL_TERMS_SCHEMA).parquet(args.terms), [args.version])
        records = spark.read.parquet(args.records)
        score_records(records, models[args.version], ["record_id"]).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
