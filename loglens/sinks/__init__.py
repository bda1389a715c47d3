"""Archive line formats and per-row writers used by the archiving job."""
