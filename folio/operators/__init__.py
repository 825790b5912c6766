"""Document-level jobs: catalog, parse, translate, classify, enrich, route."""
