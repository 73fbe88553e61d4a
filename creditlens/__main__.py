"""Command line: ``python -m creditlens list`` or ``python -m creditlens run JOB TABLES_DIR [N]``."""

from __future__ import annotations

import sys

from creditlens.plans.catalog import JOBS
from creditlens.session import cluster_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    name, tables_dir = argv[1], argv[2]
    rows = int(argv[3]) if len(argv) > 3 else 50
    spark = cluster_session(f"creditlens-{name}")
    JOBS[name](spark, tables_dir).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
