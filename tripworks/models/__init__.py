"""The star schema: staging models, the zone dimension, two fact tables and four marts."""
