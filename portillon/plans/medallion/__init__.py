"""Medallion pipeline for dated hourly counts: the raw layer, the silver table and the four gold marts."""
