"""Incremental table updates and change reporting between releases."""
