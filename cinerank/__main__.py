"""``python -m cinerank <command> ...`` runs the command line in ``cinerank.cli``."""

from cinerank.cli import main

main()
