"""Dashboard analyses, implemented as transformations of the staging DataFrame.

To restrict an analysis to specific leagues, splits or patches, apply ``filter_by_selection`` to staging first.
"""
