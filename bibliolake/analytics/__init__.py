"""Reports on research output, collaboration and citations, computed from an archive.

Unless a report says otherwise, works and authors are deduplicated to their latest record and all
other entities to their first. A citation is a distinct edge from a work to another known work.
"""
