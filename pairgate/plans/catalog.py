"""Plan registry and CLI for running a plan by name: ``python -m pairgate.plans.catalog``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pairgate.plans import (
    delays,
    dependencies,
    downstream,
    estimates,
    intake,
    joins,
    keys,
    messages,
    monitoring,
    sync_jobs,
)
from pairgate.session import build_session

_PLAN_MODULES = (
    *(sync_jobs, intake, keys, messages, joins),
    *(delays, monitoring, downstream, dependencies, estimates),
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    plan_summaries = (
        f"  {name}: {plan.__doc__.splitlines()[0]}" for name, plan in PLANS.items()
    )
    parser = argparse.ArgumentParser(
        description="Run a ready-made job or report.",
        epilog="\n".join(["plans:", *plan_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=PLANS, metavar="plan")
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument(
        "result", nargs="?", help="new Parquet folder; default: show some rows"
    )
    args = parser.parse_args(argv)

    result = PLANS[args.plan](build_session(args.plan), args.tables)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
