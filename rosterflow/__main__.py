"""``python -m rosterflow --job-name ...`` runs a configured job (see ``rosterflow.cli``)."""

from rosterflow.cli import main

main()
