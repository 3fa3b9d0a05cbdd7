"""Readers for the desk-folder feed: the arrival log, file versions and raw report lines."""
