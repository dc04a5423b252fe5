"""``python -m shelfwise.llm NAME DATA_DIR FOLDER``: run a corpus query on a data folder and publish its result."""

import argparse
import json
from collections.abc import Sequence

from shelfwise.llm.queries import CORPUS_QUERIES
from shelfwise.session import build_session
from shelfwise.sources.storage import publish_table, get_published_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and print a JSON summary."""
    queries = {query.__name__: query for query in CORPUS_QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shelfwise.llm", description="Run a corpus query."
    )
    parser.add_argument("name", choices=sorted(queries))
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument("folder", help="output folder")
    args = parser.parse_args(argv)
    spark = build_session()
    published_df = publish_table(queries[args.name](spark, args.data_dir), args.folder)
    print(
        json.dumps(
            {
                "rows": published_df.count(),
                "result": get_published_path(spark, args.folder),
            },
            indent=2,
        )
    )


if __name__ == "__main__":
    main()
