"""Graph analyses of the zone network, where trips form edges between pickup and dropoff zones.

Validation limits zone ids to a fixed range, so the graph size is bounded regardless of trip count.
Each analysis aggregates the trips into this graph once and never rescans them while iterating.
"""
