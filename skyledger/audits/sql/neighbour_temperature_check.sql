SELECT * FROM $neighbour_medians WHERE abs(deviation_c) > 5
