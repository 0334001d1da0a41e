"""Writers for import files and atomically published output folders."""
