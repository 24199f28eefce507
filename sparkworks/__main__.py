"""Run one named job from the command line.

    python -m sparkworks JOB DATA_DIR [--out PATH] [--show N] [--opt KEY=VALUE ...]

``DATA_DIR`` is the folder of input tables (for stream jobs, the folder the
sentence files arrive in).  With ``--out`` the result is written as Parquet;
otherwise the first rows are printed.  Options are passed to the job as
keyword arguments of their annotated types; lists are comma-separated.  Under
``spark-submit`` the submitted master and settings hold.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import DataFrame, SparkSession

from sparkworks.plans import cells, links, ml, streams, text
from sparkworks.session import build_session

_MODULES = (text, links, cells, streams, ml)


def jobs() -> dict[str, object]:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if returns_frame and params[:2] in (["spark", "data_dir"], ["spark", "folder"]):
                found[name] = fn
    return found


def parse_option(raw: str, kind: str) -> object:
    """An option's text as the annotated type; lists are comma-separated."""
    number = int if "int" in kind else float if "float" in kind else str
    if any(name in kind for name in ("Iterable", "Sequence", "list", "tuple")):
        return [number(item) for item in raw.split(",")]
    return number(raw)


def _session() -> SparkSession:
    """The session as submitted (master and settings kept), or a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--opt", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    parameters = inspect.signature(jobs()[args.job]).parameters
    options = {k: parse_option(v, str(parameters[k].annotation) if k in parameters else "")
               for k, v in (o.split("=", 1) for o in args.opt)}
    spark = _session()
    result = jobs()[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
