"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from plaudit.operators.refining import BY_WORD, SPELLINGS, Switches
from plaudit.plans import (
    ablation,
    baselines,
    cleaning,
    collection,
    labelling,
    selection,
    sentiment,
    study,
    training,
)
from plaudit.session import build_session
from plaudit.streaming import serving

COMMANDS = {
    "collect": (collection.collect_reviews, "turn fetched pages into raw reviews"),
    "refine": (cleaning.refine_reviews, "clean and tag raw reviews"),
    "annotate": (
        labelling.annotate_reviews,
        "label refined reviews from the annotator's replies",
    ),
    "baselines": (
        baselines.baseline_experiment_grid,
        "run six classifiers under three cleaning schemes",
    ),
    "ablation": (
        ablation.spelling_and_tagging_ablation,
        "measure what spelling correction and tagging gain",
    ),
    "tune": (
        selection.tune_and_export_model,
        "find the best model by cross-validation and save it",
    ),
    "compare": (
        selection.compare_tuned_with_pretrained,
        "judge a saved model against a pretrained one",
    ),
    "score": (
        training.score_reviews_with_saved_model,
        "score all reviews by a saved model",
    ),
    "serve": (
        serving.serve_predictions_stream,
        "answer a stream of requests by a saved model",
    ),
    "report": (
        sentiment.pages_to_topic_sentiment,
        "count sentiment by site and subject straight from pages",
    ),
    "study": (
        study.run_study_end_to_end,
        "run everything from cleaning to comparison, or resume it",
    ),
}
SWITCH_HELP = {
    "noise": "remove repeated titles, links and dictation artefacts",
    "tags": "add a subject tag",
    "lower_case": "lower-case the text",
    "spelling": "spell out emoji, delete punctuation and correct misspelled words",
    "lemmas": "reduce words to their base forms",
    "compounds": "let the spelling stage join and split words too",
    "keep_typos": "let the spelling stage clean the text but correct nothing",
}
PREVIEW_ROWS = 20


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plaudit", description="Customer-review sentiment analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    commands = {}
    for name, (job, description) in COMMANDS.items():
        command = commands[name] = subparsers.add_parser(name, help=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="the folder of the input tables",
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder for the results",
        )
    for name, help_text in SWITCH_HELP.items():
        commands["refine"].add_argument(
            "--" + name.replace("_", "-"), action="store_true", help=help_text
        )
    commands["refine"].add_argument(
        "--reviews-csv", help="raw reviews as CSV, in place of the input folder's"
    )
    commands["annotate"].add_argument(
        "--refining-dir", help="the output folder of a cleaning run"
    )
    commands["annotate"].add_argument(
        "--replies-dir", help="the folder in which the annotator's replies were stored"
    )
    commands["compare"].add_argument(
        "--tuning-dir", help="the output folder of a tuning run"
    )
    commands["compare"].add_argument(
        "--rival",
        default=selection.PRETRAINED_MODEL,
        help="the pretrained model's name",
    )
    for name in ("baselines", "study"):
        commands[name].add_argument(
            "--spelling",
            choices=SPELLINGS,
            default=BY_WORD,
            help="how to correct spelling",
        )
        commands[name].add_argument(
            "--context-tags",
            action="store_true",
            help="score senses with the trained tagger",
        )
    for name in ("score", "serve"):
        commands[name].add_argument("--model-dir", help="the folder of a saved model")
    commands["serve"].add_argument(
        "--interval", help="keep looking for requests this often, such as '10 seconds'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    parser = build_arg_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if job is cleaning.refine_reviews:
        options["switches"] = Switches(
            **{switch.name: options.pop(switch.name) for switch in fields(Switches)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    try:
        job(build_session(), **options).show(PREVIEW_ROWS, truncate=80)
    except FileNotFoundError as exc:
        parser.exit(1, f"{exc}\n")
