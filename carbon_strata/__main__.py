"""CLI entry point for ``python -m carbon_strata`` and spark-submit."""

from carbon_strata.cli import main

if __name__ == "__main__":
    main()
