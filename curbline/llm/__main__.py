"""Run a corpus operator over a Parquet table of documents, and write its full result."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from curbline.llm import bpe
from curbline.llm.documents import repartition_if_needed
from curbline.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from curbline.llm.jaccard_join import Similarity, drop_near_duplicates
from curbline.llm.line_dedup import drop_boilerplate_lines
from curbline.llm.mixing import Mix, mix_documents
from curbline.llm.pii import detect_pii
from curbline.llm.quality_classifier import grade_documents, train_grader
from curbline.llm.quality_rules import drop_low_quality
from curbline.llm.secret_scan import find_secrets
from curbline.llm.token_files import write_token_files
from curbline.llm.vocabulary import Vocabulary
from curbline.session import build_session

Arguments = argparse.Namespace
Command = Callable[[DataFrame, Arguments], DataFrame | None]


def personal_data(docs: DataFrame, args: Arguments) -> DataFrame:
    """List the spans of personal data."""
    return detect_pii(docs)


def secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """List the spans of passwords, keys and other random strings."""
    return find_secrets(docs, args.ranks)


def quality_rules(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that read like their language's prose."""
    return drop_low_quality(docs)


def quality_grades(docs: DataFrame, args: Arguments) -> DataFrame:
    """Learn from rated documents, and grade all."""
    return grade_documents(
        docs,
        train_grader(docs, docs.sparkSession.read.parquet(args.ratings)),
        args.min_grade,
    )


def exact_dedup(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one row of each text that the index has not seen, and add those texts to it."""
    return drop_exact_duplicates(
        docs, DigestIndex(docs.sparkSession, args.index), batch=args.input
    )


def near_dedup(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, Similarity(percent=args.percent))


def line_dedup(docs: DataFrame, args: Arguments) -> DataFrame:
    """Take the lines that many documents share out of the texts."""
    return drop_boilerplate_lines(docs)


def mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mix_documents(docs, Mix(dict(args.weight), args.share, seed=args.seed))


def encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Give each document its token ids and their offsets."""
    return bpe.encode(docs, args.vocabulary)


def token_files(docs: DataFrame, args: Arguments) -> None:
    """Write all token ids as binary shards."""
    write_token_files(docs, args.output, args.vocabulary, args.end_id)


def _weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)


def _vocabulary(path: str) -> Vocabulary:
    return (
        Vocabulary.from_json(path)
        if path.endswith(".json")
        else Vocabulary.from_ranks(path)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m curbline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Command) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        own.add_argument(
            "--input", required=True, help="a Parquet table with doc_id and text"
        )
        own.add_argument("--output", required=True, help="a new folder for the result")
        own.set_defaults(action=action)
        return own

    for action in (personal_data, quality_rules, line_dedup):
        command(action)
    command(secrets).add_argument("--ranks", required=True, help="a tiktoken rank file")
    own = command(quality_grades)
    own.add_argument(
        "--ratings", required=True, help="a Parquet table of doc_id and grade"
    )
    own.add_argument(
        "--min-grade", type=float, default=1, help="the least grade to keep"
    )
    command(exact_dedup).add_argument(
        "--index", required=True, help="the folder of the digest index"
    )
    command(near_dedup).add_argument(
        "--percent", type=int, default=Similarity.percent, help="the least similarity"
    )
    own = command(mix)
    own.add_argument(
        "--weight",
        type=_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    own.add_argument(
        "--share",
        type=float,
        default=Mix.share,
        help="the size of the mix against that of the input",
    )
    own.add_argument("--seed", type=int, default=Mix.seed)
    for action in (encode, token_files):
        own = command(action)
        own.add_argument(
            "--vocabulary",
            type=_vocabulary,
            required=True,
            help="a .tiktoken or tokenizers .json file",
        )
    own.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.action(
        repartition_if_needed(build_session().read.parquet(args.input)), args
    )
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
