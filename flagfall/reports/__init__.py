"""Reports on facts. Each takes any DataFrame of facts: the stored table, a release, or ``to_facts(bronze)``."""
