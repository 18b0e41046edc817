"""Reports on revenue, occupancy, listings and guests.

Reports take models as DataFrames. `bookings` are staged bookings, and priced bookings are staged bookings with
their measures. Amounts are summed without currency conversion.
"""
