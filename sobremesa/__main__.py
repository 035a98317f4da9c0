"""Entry point for ``python -m sobremesa`` and ``spark-submit``."""

from sobremesa.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
