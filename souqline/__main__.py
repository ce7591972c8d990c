"""Command line: ``python -m souqline <publisher> --root IN --out OUT``.

Runs one publishing job (see ``souqline.publish.PUBLISHERS``) with a session
built by ``souqline.session.build_session``; on a cluster, submit it with
``spark-submit`` and let the launcher choose the master.
"""

from __future__ import annotations

import argparse

from souqline.publish import PUBLISHERS
from souqline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="souqline")
    parser.add_argument("job", choices=sorted(PUBLISHERS))
    parser.add_argument("--root", required=True, help="folder of the landed tables")
    parser.add_argument("--out", required=True, help="folder the outputs are written below")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"souqline-{args.job}")
    try:
        PUBLISHERS[args.job](spark, args.root, args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
