"""Command line: run one job over a folder of tables, or the ingest stream.

    python -m tickboard list
    python -m tickboard run latest_prices /data/board [--show 20] [--out /data/out/latest]
    python -m tickboard stream /data/landing /data /data/state /data/checkpoint [--once]
"""

from __future__ import annotations

import argparse

from tickboard.plans import backfill, banners, board, connectors, ingest, markups, prices, rates
from tickboard.session import local_session
from tickboard.sources.tables import read_table

MODULES = (prices, rates, board, ingest, markups, banners, connectors, backfill)


def jobs() -> dict:
    out = {}
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_job") and callable(getattr(m, name)):
                out[name[: -len("_job")]] = getattr(m, name)
    return dict(sorted(out.items()))


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tickboard")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result here as Parquet")
    st = sub.add_parser("stream")
    st.add_argument("landing")
    st.add_argument("base", help="folder the landed file names are relative to")
    st.add_argument("state")
    st.add_argument("checkpoint")
    st.add_argument("--tables", help="folder with quote_ticks.parquet to start from")
    st.add_argument("--once", action="store_true", help="take what has landed, then stop")
    a = p.parse_args(argv)
    if a.cmd == "list":
        print("\n".join(jobs()))
        return
    spark = local_session()
    if a.cmd == "run":
        df = jobs()[a.job](spark, a.root)
        if a.out:
            df.write.parquet(a.out)
        else:
            df.show(a.show, truncate=False)
        return
    from tickboard.plans import live_history
    from tickboard.streaming import ingest_stream as S

    if a.tables:
        live_history.create_history(spark, a.state, read_table(spark, a.tables, "quote_ticks"))
    S.start_ingest_stream(
        spark, a.landing, a.base, a.state, a.checkpoint, available_now=a.once
    ).awaitTermination()


if __name__ == "__main__":
    main()
