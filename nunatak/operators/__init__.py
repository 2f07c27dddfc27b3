"""Lazy DataFrame operators on cell tables, sector tables, ensembles and option sets."""
