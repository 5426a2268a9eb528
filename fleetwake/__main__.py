"""Entry point for ``python -m fleetwake``; see ``fleetwake.cli``."""

from fleetwake.cli import main

if __name__ == "__main__":
    main()
